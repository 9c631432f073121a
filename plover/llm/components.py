"""Connected components of a graph by repeated rewiring to smallest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Each round links the neighbours of every node to the smallest of them, first those
    greater than the node, then the others, until the graph consists of stars.  The
    number of rounds grows with the logarithm of the longest path.  Neighbours are
    never gathered: a round takes two aggregations and two joins, so a node with very
    many neighbours does no harm.  Every round is written to ``work_dir``, which cuts
    the plan and survives lost executors.
    """
    spark, before = edges.sparkSession, None

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{work_dir}/{name}")

    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.col("_a")).alias("low"))

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    turn = 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(lowest(both), F.col("a") == F.col("_a")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct())
        small = large.join(lowest(large), F.col("a") == F.col("_a"))
        edges = stored(small.select("b", "low").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(small.select("a", F.col("low").alias("b"))).distinct(), f"edges-{turn}")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, turn = now, turn + 1
