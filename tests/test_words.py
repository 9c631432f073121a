"""Word counts: tokenizer edge cases and agreement with a plain-Python count."""

from __future__ import annotations

import collections
import re

from pyspark.sql import functions as F

from plover.functions.text import STOPWORDS, tokenize_letters, tokenize_whitespace
from plover.plans import words


EDGE_LINES = ["The cat , the DOG.", "", "(I) don't e-mail  them ", "123", "Été 42x"]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def _as_dict(df):
    return {r["word"]: r["count"] for r in df.collect()}


def _java_split(line, pattern):
    if line == "":
        return [""]
    parts = re.split(pattern, line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_letter_count_edge_cases(spark):
    got = _as_dict(words.word_count(_lines(spark, EDGE_LINES)))
    expected = {"": 2, "The": 1, "cat": 1, "the": 1, "DOG": 1, "I": 1, "don": 1, "t": 1,
                "e": 1, "mail": 1, "them": 1, "Été": 1, "x": 1}
    assert got == expected


def test_normalized_count_edge_cases(spark):
    got = _as_dict(words.word_count_normalized(_lines(spark, EDGE_LINES)))
    expected = {"": 3, "the": 2, "cat": 1, "dog": 1, "dont": 1, "email": 1, "123": 1,
                "été": 1, "42x": 1}
    assert got == expected


def test_separator_only_and_odd_white_space(spark):
    lines = ["   ", " a", "a b c\t", "\t\t", "x\x0by", ",,,", "A,B"]
    got = _as_dict(words.word_count_normalized(_lines(spark, lines)))
    expected = collections.Counter()
    stop = set(STOPWORDS)
    for line in lines:
        for tok in _java_split(line, r"[ \t\n\x0b\f\r]"):
            w = tok.lower()
            w = "".join(ch for ch in w if ch not in "(),.\"':;-?!")
            if w not in stop:
                expected[w] += 1
    assert got == dict(expected)
    letters = _as_dict(words.word_count(_lines(spark, lines)))
    assert letters == {"": 1, "a": 2, "b": 1, "c": 1, "x": 1, "y": 1, "A": 1, "B": 1}


def test_decomposed_accent_splits_letter_words(spark):
    # "e" followed by a combining acute accent: the mark is not a letter.
    got = _as_dict(words.word_count(_lines(spark, ["café ok"])))
    assert got == {"cafe": 1, "ok": 1}


def test_language_counts(spark):
    lines = ["pt\tA casa", "xx yy", "PT\tcasa", "es\t", "fr\tle chat"]
    got = {(r["language"], r["word"]): r["count"]
           for r in words.word_count_per_language(_lines(spark, lines)).collect()}
    assert got[("pt", "a")] == 1 and got[("pt", "casa")] == 1
    assert got[(None, "pt")] == 1 and got[(None, "casa")] == 1 and got[(None, "xx")] == 1
    assert got[("es", "")] == 1
    assert got[("fr", "le")] == 1


def test_jobs_write_formatted_lines(spark, scratch):
    src = f"{scratch}/in.txt"
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("Hello, hello world\n\nis it\n")
    words.word_count_letters_job(spark, src, f"{scratch}/letters")
    words.word_count_normalized_job(spark, src, f"{scratch}/normalized")
    letters = set(r.value for r in spark.read.text(f"{scratch}/letters").collect())
    assert letters == {"Hello: 1", "hello: 1", "world: 1", ": 1", "is: 1", "it: 1"}
    normalized = set(r.value for r in spark.read.text(f"{scratch}/normalized").collect())
    assert normalized == {"hello --> 2", "world --> 1", " --> 1", "it --> 1"}


def test_top_words_and_heavy_hitters_on_tables(spark, small_tables):
    counts = _as_dict(words.word_count_normalized_report(spark, small_tables))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    top = words.top_words(spark, small_tables).orderBy("rank").collect()
    assert [(r["word"], r["count"]) for r in top] == ranked[:100]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    n = sum(counts.values())
    hitters = {r["word"]: r["count"] for r in words.heavy_hitter_words_approx(spark, small_tables).collect()}
    assert set(hitters) == {w for w, c in counts.items() if c >= 0.001 * n}


def test_long_runs_of_separators_take_linear_time(spark):
    import time
    million = 1_000_000
    lines = _lines(spark, ["a" + " 7" * million + "b", "a" + "7 " * million])
    tokens = lines.select(F.size(tokenize_letters("value")).alias("letters"), F.size(tokenize_whitespace("value")).alias("words"))
    start = time.perf_counter()
    assert [tuple(r) for r in tokens.collect()] == [(2, million + 1), (1, million)]
    assert time.perf_counter() - start < 20
