"""Wide-column tables as DataFrames of cells.

A cell is ``(row_key, family, qualifier, value, version)``.  A table declares
its column families; puts to other families are rejected.  Reads resolve
versions: for each cell the put with the largest version wins, ties going to
the largest value.  All scans below run over resolved cells, so an
overwritten value no longer matches.

Storage (``cells_bulk_write``): cells are range-partitioned and sorted by row
key and stored partitioned by family, so a family selection prunes folders
and key, prefix and range predicates prune row groups through Parquet
min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CELL_KEY = ["row_key", "family", "qualifier"]


def declared_cells(cells: DataFrame, families: list[str]) -> DataFrame:
    """Puts to declared families only."""
    return cells.where(F.col("family").isin(families))


def resolve_versions(cells: DataFrame) -> DataFrame:
    """Current value of every cell: largest version wins, ties to the largest value.

    The maximum of ``(version, value)`` is combined partially inside each
    task, so a row key taking a large share of all puts is reduced before
    the shuffle.
    """
    newest = cells.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("_v"))
    return newest.select(*CELL_KEY, F.col("_v.value").alias("value"), F.col("_v.version").alias("version"))


def cells_put(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply puts to a cell table; reads see the newest write."""
    return resolve_versions(cells.select(*CELL_COLUMNS).unionByName(updates.select(*CELL_COLUMNS)))


def cells_get(cells: DataFrame, key: str) -> DataFrame:
    """All cells of one row."""
    return cells.where(F.col("row_key") == key)


def cells_scan(cells: DataFrame) -> DataFrame:
    """All cells in byte order of row key, family and qualifier."""
    return cells.orderBy(*CELL_KEY)


def cells_prefix_scan(cells: DataFrame, prefix: str) -> DataFrame:
    """Cells of rows whose key starts with ``prefix`` (byte for byte, case-sensitive)."""
    return cells.where(F.col("row_key").startswith(prefix))


def prefix_successor(prefix: str) -> str | None:
    """The smallest string greater than every string starting with ``prefix``; None if unbounded."""
    data = bytearray(prefix.encode("utf-8"))
    while data and data[-1] == 0xFF:
        data.pop()
    if not data:
        return None
    data[-1] += 1
    return data.decode("utf-8", errors="surrogateescape")


def cells_range_scan(cells: DataFrame, start: str, stop: str | None) -> DataFrame:
    """Cells of rows with ``start <= row_key < stop`` in byte order; ``stop`` None is unbounded."""
    cond = F.col("row_key") >= F.lit(start)
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def cells_select_columns(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``family:qualifier`` columns, or whole families given as ``family``."""
    cond = F.lit(False)
    for spec in columns:
        family, _, qualifier = spec.partition(":")
        term = F.col("family") == family
        if qualifier:
            term = term & (F.col("qualifier") == qualifier)
        cond = cond | term
    return cells.where(cond)


def cells_value_filter(cells: DataFrame, regex: str) -> DataFrame:
    """Cells whose value matches ``regex`` anywhere (unanchored); only those cells are kept."""
    return cells.where(F.col("value").rlike(regex))


def cells_describe(puts: DataFrame, families: list[str]) -> DataFrame:
    """Profile of the puts per family and qualifier, marking undeclared families."""
    return (puts.groupBy("family", "qualifier")
            .agg(F.count(F.lit(1)).alias("puts"), F.count_distinct("row_key").alias("row_keys"))
            .withColumn("declared", F.col("family").isin(families)))


def rows_to_cells(df: DataFrame, key: str, mapping: list[tuple[str, str, str]],
                  keep: list[str] | None = None) -> DataFrame:
    """Turn columns into cells: ``mapping`` lists (family, qualifier, source column).

    One output row per mapped column of each input row, built with ``inline``
    so the expansion stays in generated code.
    """
    keep = keep or []
    cells = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(q).alias("qualifier"),
                                F.col(c).cast("string").alias("value")) for f, q, c in mapping])
    return df.select(*keep, F.col(key).alias("row_key"), F.inline(cells))


def cells_bulk_write(cells: DataFrame, path: str, families: list[str], partitions: int | None = None,
                     mode: str = "append") -> int:
    """Write declared cells stored by family, each file ordered by row key; return the rejected count.

    Cells of undeclared families are not written; their number is returned so
    the caller can report them.
    """
    ok = cells.where(F.col("family").isin(families))
    n = partitions or cells.sparkSession.sparkContext.defaultParallelism
    (ok.repartitionByRange(n, "row_key").sortWithinPartitions("family", "row_key", "qualifier")
     .write.mode(mode).partitionBy("family").parquet(path))
    return cells.where(~F.col("family").isin(families)).count()


def read_cell_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
