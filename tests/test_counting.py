"""Global numbering over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from plover.operators.counting import global_row_number


def test_every_number_once(spark, scratch):
    n = 3_000_000
    rows = spark.range(n, numPartitions=16).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("key"), "id")
    global_row_number(rows, [F.col("key")]).write.parquet(f"{scratch}/numbered")
    got = spark.read.parquet(f"{scratch}/numbered")
    summary = got.agg(F.count(F.lit(1)), F.count_distinct("position"), F.min("position"), F.max("position"), F.count_distinct("id")).first()
    assert tuple(summary) == (n, n, 1, n, n)
    spans = got.groupBy("key").agg((F.max("position") - F.min("position") + 1).alias("span"), F.count(F.lit(1)).alias("n"))
    assert spans.where("span != n").isEmpty()


def test_empty_table(spark):
    assert global_row_number(spark.range(0), [F.col("id")]).count() == 0
