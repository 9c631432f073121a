"""Batch file writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_sink(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the single string column of ``lines`` as sharded, unordered text files."""
    lines.write.mode(mode).text(path)


def parquet_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append to the Parquet table at ``path``, creating it when missing."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_batch(rows: DataFrame, table: str, batch_id: int, location: str | None = None) -> None:
    """Store ``rows`` in the catalog table ``table`` as batch ``batch_id``, replacing an earlier attempt at it.

    The table is created if missing, with the columns of ``rows`` and a partition column ``_batch_id``.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        empty = rows.limit(0).withColumn("_batch_id", F.lit(0).cast("long"))
        writer = empty.write.format("parquet").partitionBy("_batch_id").mode("ignore")
        (writer.option("path", location) if location else writer).saveAsTable(table)
    stored = [F.col(c) for c in spark.table(table).columns if c != "_batch_id"]
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (_batch_id = {int(batch_id)}) SELECT * FROM {{rows}}", rows=rows.select(*stored))
