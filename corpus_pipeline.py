"""From raw documents to training records.

Five stages, each working on all that the one before it kept:

1. ``toxicity`` leaves out documents that the toxicity model rejects.
2. ``near_duplicates`` keeps one document of each group of similar ones.
3. ``decontamination`` leaves out documents that contain an item of the benchmark.
4. ``mixing`` repeats or leaves out documents so that sources get their target weights.
5. ``token_records`` writes the tokenised documents to record files and describes each record.

All but the last return the columns of their input, whatever their names.  Every row is
judged by itself, so ids may be missing, repeat, or belong to several texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.decontamination import find_contamination
from plover.llm.shingle_join import similar_texts
from plover.llm.source_mix import mix_sources
from plover.llm.token_records import default_tokenizer, token_digest, write_records
from plover.llm.toxicity import held_out, score_toxicity, train_toxicity
from plover.session import new_run_dir
from plover.sources.files import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that a model, trained on the labelled ones, finds toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()), new_run_dir(spark, "toxicity"))
    own = {c: f"_own_{c}" for c in ("score", "worst_sentence") if c in docs.columns}
    scored = score_toxicity(docs.withColumnsRenamed(own), model).where("score < 0.5")
    return scored.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the first in the table, of each group that shares 80% of its runs of five words.

    Rows are numbered in a stored copy, as they may be equal in all columns.
    """
    work_dir = new_run_dir(spark, "near-duplicates")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{work_dir}/numbered")
    numbered = spark.read.parquet(f"{work_dir}/numbered")
    groups = similar_texts(numbered.select(F.col("_row").alias("doc_id"), "text"), f"{work_dir}/groups")
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return numbered.join(others, "_row", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that contain an item of the benchmark, also with other names and numbers."""
    row = F.xxhash64("doc_id", "text")  # ids alone may belong to several texts
    found = find_contamination(docs.select(row.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias("_found")).distinct(), row == F.col("_found"), "left_anti")


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with 150% of their words, sources weighing 3, 1 and 2 in turn and none more than doubled."""
    return mix_sources(docs, [3, 1, 2], 1.5, 2.0, new_run_dir(spark, "mix"))


def token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write ``docs`` as token records, read them back and describe each."""
    return token_digest(write_records(docs, new_run_dir(spark, "token-records"), default_tokenizer()))


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixing", mixing), ("token_records", token_records)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    work_dir, docs = new_run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
