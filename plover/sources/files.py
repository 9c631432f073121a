"""Batch file readers: Parquet tables, text lines and all-string CSV."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows of ``schema`` if nothing was stored there yet."""
    nothing = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*nothing.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, empty lines included.

    The column is ``value``; line breaks (``\\n``, ``\\r\\n``, ``\\r``) are removed.
    """
    return spark.read.text(path)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated files with a header row, every value kept as a string.

    No type inference takes place, so ``18`` stays ``"18"``; quoted fields may
    contain commas and doubled quotes.  Empty fields read as ``""``.
    """
    df = (spark.read.option("header", True).option("multiLine", True).option("inferSchema", False)
          .option("escape", '"').option("nullValue", None)
          .option("emptyValue", "").csv(path))
    return df.fillna("")
