"""Forest-fire records loaded into a wide-column cell table.

Each record becomes nine cells under the row key ``X#Y#month#day#`` plus
eight hex digits derived from its line number: family ``fwi`` holds ffmc,
dmc, dc and isi, family ``metric`` holds temp, RH, wind, rain and area.  Values
are the CSV strings exactly, so ``18`` never becomes ``18.0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.keys import composite_row_key, hex_suffix, key_prefix_filter
from plover.operators import cells as C
from plover.operators.counting import global_row_number
from plover.sources.files import csv_scan, read_table

FIRE_FAMILIES = ["fwi", "metric"]

# Cells of a fire record: (family, qualifier, source column).
FIRE_CELLS = [("fwi", "ffmc", "FFMC"), ("fwi", "dmc", "DMC"), ("fwi", "dc", "DC"), ("fwi", "isi", "ISI"),
              ("metric", "temp", "temp"), ("metric", "RH", "RH"), ("metric", "wind", "wind"),
              ("metric", "rain", "rain"), ("metric", "area", "area")]

KEY_FIELDS = ["X", "Y", "month", "day"]

DOCUMENTED_PREFIX = "2#2#aug#"


def fire_cells(records: DataFrame, line_column: str = "line_no", columns: list[str] | None = None) -> DataFrame:
    """Cells of fire records: (line_no, row_key, family, qualifier, value).

    ``columns`` (``family`` or ``family:qualifier`` entries) limits the cells
    built, so the scan reads only the source columns they need.
    """
    mapping = FIRE_CELLS
    if columns is not None:
        wanted = [c.partition(":") for c in columns]
        mapping = [m for m in FIRE_CELLS if any(m[0] == f and (not q or m[1] == q) for f, _, q in wanted)]
    keyed = records.withColumn("_key", composite_row_key(KEY_FIELDS, hex_suffix(line_column)))
    return C.rows_to_cells(keyed, "_key", mapping, keep=[line_column])


def wide_column_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every fire record, one row per cell."""
    return fire_cells(read_table(spark, tables_dir, "fire_records"))


def wide_column_load_job(spark: SparkSession, csv_path: str, table_dir: str) -> int:
    """Load a fire CSV (header, all strings) into the cell table; return rejected cells.

    Line numbers count from 2, the first record after the header.  Cells whose
    key and column are already stored are skipped, so reloading the same lines
    adds no rows.
    """
    from pyspark.sql.utils import AnalysisException

    rows = csv_scan(spark, csv_path).withColumn("_rid", F.monotonically_increasing_id())
    numbered = global_row_number(rows, [F.col("_rid")], "_pos")
    numbered = numbered.withColumn("line_no", F.col("_pos") + 1).drop("_rid", "_pos")
    cells = fire_cells(numbered).drop("line_no")
    try:
        stored = spark.read.parquet(table_dir).select(*C.CELL_KEY)
        cells = cells.join(stored, C.CELL_KEY, "left_anti")
    except AnalysisException:
        pass
    cells = cells.withColumn("version", F.lit(0).cast("long"))
    return C.cells_bulk_write(cells.checkpoint(), table_dir, FIRE_FAMILIES)


def prefix_cells(spark: SparkSession, tables_dir: str, prefix: str,
                 columns: list[str] | None = None) -> DataFrame:
    """Cells of the fire records whose row key starts with ``prefix``.

    The prefix is also translated into comparisons on X, Y, month and day, so
    the scan reads only the matching records' row groups.
    """
    records = read_table(spark, tables_dir, "fire_records").where(key_prefix_filter(KEY_FIELDS, prefix))
    return C.cells_prefix_scan(fire_cells(records, columns=columns), prefix)


def fire_prefix_area_scan(spark: SparkSession, tables_dir: str, prefix: str = DOCUMENTED_PREFIX) -> DataFrame:
    """Burnt-area cells of rows whose key starts with the documented prefix."""
    cells = prefix_cells(spark, tables_dir, prefix, ["metric:area"])
    return cells.select("line_no", "row_key", "value")


def fire_prefix_family_scan(spark: SparkSession, tables_dir: str, prefix: str = DOCUMENTED_PREFIX) -> DataFrame:
    """The whole metric family of rows whose key starts with the documented prefix."""
    cells = prefix_cells(spark, tables_dir, prefix, ["metric"])
    return cells.select("line_no", "row_key", "qualifier", "value")
