"""Runs of words against a search by brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from plover.llm import periodic_runs
from plover.llm.periodic_runs import agreement, find_runs, recompress, word_runs


def plain_runs(words):
    """Try every period everywhere; a stretch counts under its smallest period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = None
        for k in range(len(words) - p + 1):
            if k < len(words) - p and words[k] == words[k + p]:
                start = k if start is None else start
            elif start is not None:
                if k + p - start >= max(6, 4 * p):
                    found.setdefault((start, k + p), p)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def plain_collapse(words, runs):
    gone = {k for a, n, p in runs for k in range(a + p, a + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def odd_texts(rng):
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 500, ["a", "b"] * 3, ["a", "b"] * 4, list("abcabcabcabcab"), (["a"] * 7 + ["b"]) * 6]
    for _ in range(300):
        text = [rng.choice("abc") for _ in range(rng.randint(0, 40))]
        piece = [rng.choice("abcd") for _ in range(rng.randint(1, 12))]
        texts.append(text + (piece * rng.randint(1, 9))[:rng.randint(0, 90)] + text[::-1])
    return texts + texts[:20]


def test_agreement_equals_comparing_words():
    rng = np.random.default_rng(2)
    words = np.concatenate([np.tile(rng.integers(0, 3, n), 5) for n in (1, 2, 7, 30, 100)] * 2 + [[9]])
    levels, places = recompress(words), rng.integers(0, len(words), (400, 2))
    for (a, b), n in zip(places, agreement(levels, *places.T)):
        if a != b:
            expected = next((k for k in range(len(words) - max(a, b)) if words[a + k] != words[b + k]), len(words) - max(a, b))
            assert n == expected


def test_runs_equal_brute_force():
    for text in odd_texts(random.Random(5)):
        got = word_runs(np.array([ord(w) for w in text] + [0], np.int64))
        assert [(a, b - a, p) for a, b, p in got.tolist()] == plain_runs(text), text


def test_runs_of_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_TOGETHER", 2_000)
    texts = odd_texts(random.Random(6)) + [[f"w{k % 700}" for k in range(3_000)]]
    rows = [(k, " \n".join(t), None) for k, t in enumerate(texts)] + [(None, None, "x"), (-1, " \t", "x")]
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()}
    assert len(got) == len(rows) and got[None] == got[-1] == ([], "")
    for k, text in enumerate(texts):
        runs = plain_runs(text)
        assert got[k] == (runs, plain_collapse(text, runs))


def test_no_rows_no_runs(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
