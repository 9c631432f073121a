"""The stages from raw documents to token records on a table with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _row string"
QUESTION = "On monday morning the teacher bought 12 apples for 30 dollars and then gave 12 apples to the other children of the class"


@pytest.fixture
def tables(spark, scratch):
    rng = random.Random(12)
    prose = lambda n=60: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))
    rows = [(k, f"{prose()}. {'you zzfool and zzbrute. ' if k % 4 == 0 else ''}{prose()}", "en", f"s{k % 3}", 1, 7.0, "r") for k in range(200)]
    rows += [(1, prose(), "en", "s1", 1, 7.0, "r"), rows[2], rows[2], (None, rows[2][1], None, None, None, None, None), (None, None, None, None, None, None, None),
             (3, f"{prose()} {QUESTION} {prose()}", "en", "s0", 1, 7.0, "r"), (500, rows[1][1], "en", "s0", 1, 7.0, "r")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_judge_every_row_by_itself(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{tables}/{name}")
        docs = spark.read.parquet(f"{tables}/{name}")
        kept[name] = docs.collect()
        assert docs.columns == columns or name == "token_records"
    assert not any("zzfool" in (r.text or "") for r in kept["toxicity"]) and len(kept["toxicity"]) == 157
    assert {r.score for r in kept["toxicity"]} == {7.0, None}
    texts = Counter(r.text for r in kept["near_duplicates"])
    assert max(texts.values()) == 1 and len(texts) == 153
    assert texts.keys() - {r.text for r in kept["decontamination"]} == {r.text for r in kept["near_duplicates"] if QUESTION in (r.text or "")}
    assert len(kept["decontamination"]) == 152 and len(kept["token_records"]) == len(kept["mixing"]) > 152
