"""Counting and ranking operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.session import new_run_dir

# Bits that monotonically_increasing_id() reserves for the row number inside a partition.
_ROW_BITS = 33


def count_per_element(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Occurrences of each distinct value of ``column``.

    Spark aggregates partially before the shuffle, so a value that dominates
    the input is combined inside each task and never gathers in one place.
    """
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def global_row_number(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows 1, 2, 3, ... in ``order`` without a single-partition window.

    The rows are sorted once and written to shared storage with their partition and
    their place in it.  Both the numbers of rows per partition and the rows themselves
    come from that copy, so they always agree.  Rows that ``order`` doesn't tell apart
    are ordered by a hash of their values, so that many of them can share the work.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "numbered")
    ties = F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind])
    df.orderBy(*order, ties).withColumn("_rid", F.monotonically_increasing_id()).write.parquet(path)
    part, place = F.shiftright("_rid", _ROW_BITS), F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    stored = spark.read.parquet(path).withColumn("_part", part)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (stored.join(F.broadcast(offsets), "_part")  # one row per partition
            .withColumn(name, F.col("_offset") + place + 1).drop("_rid", "_part", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a gap-free rank.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no full sort takes place; the final
    numbering runs over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
