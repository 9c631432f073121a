"""Fingerprints against the similarity that they stand for. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from plover.llm.weighted_sampling import fingerprint_texts, likeness, weighted_words

SCHEMA = "doc_id long, copy int, text string, part string, word string, fingerprint string"


def jaccard(a, b):
    """Generalised Jaccard similarity of two texts by the numbers of their words."""
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_words_are_counted(spark):
    texts = ["b a\n\tB  a É é a ", None, "", " \t "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(weighted_words(F.col("text")).alias("w")).collect()
    assert sorted(w.n for w in rows[0].w) == [1, 1, 2, 3]
    assert rows[1].w == rows[2].w == rows[3].w and len(rows[1].w) == 1


def test_likeness_follows_similarity(spark):
    rng, rows, expected = random.Random(9), [], {}
    for k in range(300):
        words = [f"w{rng.randint(0, rng.choice((3, 40, 400)))}" for _ in range(rng.choice((2, 10, 100, 600)))]
        cut = rng.randint(0, len(words))
        other = words[:cut] + [f"w{rng.randint(0, 500)}" for _ in range(rng.randint(0, len(words)))] + ["end"]
        rng.shuffle(other)
        rows += [(k, 0, " ".join(words), "p", None, "f"), (k, 1, " ".join(other), "p", None, "f")]
        expected[k] = jaccard(*(r[2] for r in rows[-2:]))
    prints = fingerprint_texts(spark.createDataFrame(rows, SCHEMA), ["doc_id", "copy"])
    pairs = prints.groupBy("doc_id").agg(F.min_by("fingerprint", "copy").alias("a"), F.max_by("fingerprint", "copy").alias("b"))
    got = {r.doc_id: r for r in pairs.select("doc_id", "a", "b", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = [got[k].near - e for k, e in expected.items()]
    assert len(errors) == 300
    assert abs(sum(errors) / 300) < 0.015 and sum(e * e for e in errors) / 300 < 0.25 / 50


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, 0, "One two two", None, None, None), (2, 0, "one  TWO\ntwo", None, None, None), (3, 0, None, None, None, None), (4, 0, " ", None, None, None),
            (None, 0, "two one one", None, None, None), (5, 0, "x " * 50_000, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.fingerprint for r in fingerprint_texts(table, ["doc_id"]).collect()}
    assert len(got) == 6 and got[1] == got[2] != got[None] and got[3] == got[4]
    assert {r.doc_id: r.fingerprint for r in fingerprint_texts(table.where("doc_id = 1"), ["doc_id"]).collect()} == {1: got[1]}
    same = spark.createDataFrame([(got[1], got[2]), (got[1], got[3]), (got[3], got[4])], "a string, b string")
    assert [r[0] for r in same.select(likeness(F.col("a"), F.col("b"))).collect()] == [1, 0, 1]
    assert fingerprint_texts(table.limit(0), ["doc_id"]).count() == 0
