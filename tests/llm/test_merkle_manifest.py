"""Manifests of small tables against a plain recursion over whole trees. All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from plover.llm.merkle_manifest import prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, place long, id string"


def plain_leaf(row, text):
    fields = (row[0], row[1], row[2], row[3], text)
    return sha256("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields).encode()).hexdigest()


def plain_tree(nodes):
    """Root, and for each node its siblings before and after, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = k // 8 * 8
            path.append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + 8])))
        nodes, at = [sha256("".join(nodes[k:k + 8]).encode()).hexdigest() for k in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], paths


def plain_manifest(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees, found = [], []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r, r[4])))
        trees.append((own, *plain_tree([plain_leaf(r, r[4]) for r in own])))
    root, tops = plain_tree([subroot for _, subroot, _ in trees])
    for (own, subroot, paths), top in zip(trees, tops):
        for row, path in zip(own, paths):
            node, path = plain_leaf(row, row[5]), path + top
            for before, after in path:
                node = sha256((before + node + after).encode()).hexdigest()
            proof = sha256("".join(b + a for b, a in path).encode()).hexdigest()
            found.append((row[0], plain_leaf(row, row[4]), subroot, root, proof, node, node == root))
    return found


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_plain_recursion(spark, scratch, levels):
    rng = random.Random(levels)
    rows = []
    for n, lang in [(1, None), (8, ""), (9, "Z"), (65, "a"), (150, "é"), (3, "zz"), (64, "b"), *((1, f"x{k}") for k in range(9))]:
        for _ in range(n):
            text = rng.choice([None, "", "abc", "Äbc DEF", "Abc " * rng.randint(1, 50)])
            received = rng.choice([text, text, (text or "x").lower(), None])
            rows.append((rng.choice([None, *range(-5, 2000)]), rng.choice([None, "s"]), lang, rng.choice([None, 7]), text, received, "t", 1, "i"))
    rows += rows[20:30]  # repeated whole
    got = prove_documents(spark.createDataFrame(rows, SCHEMA), f"{scratch}/manifest", "received", levels).collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, plain_manifest(rows)))


def test_proofs_lead_to_the_root(spark, scratch):
    rows = [(k, "s", "en", 1, f"text {k}", f"text {k}", None, None, None) for k in range(100)]
    for r in prove_documents(spark.createDataFrame(rows, SCHEMA), f"{scratch}/manifest", levels=1, with_proofs=True).collect():
        node = r.leaf
        for step in r.proof:
            node = sha256((step.before + node + step.after).encode()).hexdigest()
        assert r.verified and node == r.root and len(r.proof) == 3


def test_empty_table_has_no_manifest(spark, scratch):
    assert prove_documents(spark.createDataFrame([], SCHEMA), f"{scratch}/manifest").count() == 0
