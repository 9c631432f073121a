"""The vehicle table: wide-column puts, their resolution and the documented scans.

The table declares families ``det`` (company, route) and ``loc`` (lat, long);
puts to any other family are rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.functions.keys import salted_row_key, salt_bucket
from plover.operators import cells as C
from plover.operators.counting import global_row_number
from plover.operators.merge import merge_batch, read_merged
from plover.session import new_run_dir
from plover.sources.files import read_table

VEHICLE_FAMILIES = ["det", "loc"]

# Puts before this instant build the table; later ones form the update batch.
UPSERT_SPLIT = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)


def cell_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_mutations")


def latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value and version of every cell of the declared families."""
    return C.resolve_versions(C.declared_cells(cell_mutations(spark, tables_dir), VEHICLE_FAMILIES))


def vehicle_cells_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_cells(spark, tables_dir).select(*C.CELL_COLUMNS)


def cells_get(spark: SparkSession, tables_dir: str, key: str = "M100-101") -> DataFrame:
    return C.cells_get(latest_cells(spark, tables_dir), key).select("family", "qualifier", "value", "version")


def cells_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All current cells numbered in byte order of row key, family and qualifier."""
    ordered = global_row_number(latest_cells(spark, tables_dir),
                                [F.col("row_key"), F.col("family"), F.col("qualifier")], "position")
    return ordered.select("position", *C.CELL_COLUMNS)


def cells_prefix_scan(spark: SparkSession, tables_dir: str, prefix: str = "M100-1") -> DataFrame:
    return C.cells_prefix_scan(latest_cells(spark, tables_dir), prefix).select(*C.CELL_COLUMNS)


def cells_range_scan(spark: SparkSession, tables_dir: str, start: str = "M120",
                     stop: str = "M130") -> DataFrame:
    return C.cells_range_scan(latest_cells(spark, tables_dir), start, stop).select(*C.CELL_COLUMNS)


def cells_select_columns(spark: SparkSession, tables_dir: str, column: str = "det:route") -> DataFrame:
    return C.cells_select_columns(latest_cells(spark, tables_dir), [column]).select("row_key", "value", "version")


def cells_value_filter(spark: SparkSession, tables_dir: str, regex: str = "88") -> DataFrame:
    routes = C.cells_select_columns(latest_cells(spark, tables_dir), ["det:route"])
    return C.cells_value_filter(routes, regex).select("row_key", "value")


def cells_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cells_describe(cell_mutations(spark, tables_dir), VEHICLE_FAMILIES)


def vehicles_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys per current route value."""
    routes = C.cells_select_columns(latest_cells(spark, tables_dir), ["det:route"])
    return routes.groupBy(F.col("value").alias("route")).agg(F.count(F.lit(1)).alias("vehicles"))


def salted_keys(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Distinct row keys with a salt bucket and the salted key ``NN#row_key``."""
    keys = cell_mutations(spark, tables_dir).select("row_key").distinct()
    return keys.select("row_key", salt_bucket("row_key", buckets).alias("bucket"),
                       salted_row_key("row_key", buckets).alias("salted_key"))


CELLS_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"


def merge_cells(table_dir: str, puts: DataFrame, batch_id: int) -> None:
    """Merge a batch of puts into the stored cell table; each cell keeps its newest value."""
    merge_batch(table_dir, C.declared_cells(puts, VEHICLE_FAMILIES).select(*C.CELL_COLUMNS), C.resolve_versions, batch_id)


def vehicle_cells_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the table from early puts, merge the later puts as one batch, read it back."""
    run = new_run_dir(spark, "vehicle_cells")
    puts = cell_mutations(spark, tables_dir)
    split = int(UPSERT_SPLIT.timestamp()) * 1_000_000
    merge_cells(f"{run}/cells", puts.where(F.col("version") < split), 0)
    merge_cells(f"{run}/cells", puts.where(F.col("version") >= split), 1)
    return read_merged(spark, f"{run}/cells", C.resolve_versions, CELLS_SCHEMA)


# Length of the pieces that a vehicle's history is cut into, in microseconds, so that no vehicle needs a task of its own.
HISTORY_PIECE = 86_400_000_000

HISTORY_CELLS = {"company": ("det", "company"), "route": ("det", "route"), "lat": ("loc", "lat"), "long": ("loc", "long")}


def vehicle_history(cells: DataFrame) -> DataFrame:
    """Each position of each vehicle, with the company and route it had at that time.

    Values are those of the newest puts up to the position's version.  They are looked
    up in pieces of a day; what a piece needs from earlier ones is one row per day.
    ``promoted_key`` sorts positions by company, route, time and vehicle.
    """
    put = {name: (F.col("family") == f) & (F.col("qualifier") == q) for name, (f, q) in HISTORY_CELLS.items()}
    states = (cells.groupBy("row_key", "version").agg(*[F.max(F.when(at, F.col("value"))).alias(n) for n, at in put.items()])
              .withColumn("_piece", F.floor(F.col("version") / HISTORY_PIECE)))
    ends = states.groupBy("row_key", "_piece").agg(*[
        F.max(F.when(F.col(n).isNotNull(), F.struct("version", n)))[n].alias(n) for n in put])
    earlier = Window.partitionBy("row_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("row_key", "_piece", *[F.last(n, ignorenulls=True).over(earlier).alias(f"_{n}") for n in put])
    so_far = Window.partitionBy("row_key", "_piece").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    current = [F.last(n, ignorenulls=True).over(so_far).alias(n) for n in put]
    filled = (states.select("row_key", "_piece", "version", (F.col("lat").isNotNull() | F.col("long").isNotNull()).alias("_moved"), *current)
              .where("_moved").join(before, ["row_key", "_piece"])
              .select("row_key", "version", *[F.coalesce(n, f"_{n}").alias(n) for n in put]))
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("company", "route", "version", "row_key")]
    return filled.select("row_key", "version", F.concat_ws("#", *parts).alias("promoted_key"), *put)


def vehicle_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the position history of all vehicles in the order of its promoted key, and read it back."""
    run = new_run_dir(spark, "vehicle_history")
    cells = C.declared_cells(cell_mutations(spark, tables_dir), VEHICLE_FAMILIES)
    vehicle_history(cells).orderBy("promoted_key").write.parquet(f"{run}/history")
    return spark.read.parquet(f"{run}/history")


def store_salted_history(history: DataFrame, table_dir: str, buckets: int = 16) -> None:
    """Store position histories by salt bucket, ordered by ``promoted_key`` within each.

    The bucket depends on the key alone, so that one busy route is written and read by all of them.
    """
    salted = history.withColumn("bucket", salt_bucket("promoted_key", buckets))
    salted.orderBy("bucket", "promoted_key").write.partitionBy("bucket").parquet(table_dir)


def history_key_range(company: str, route: str, start: int, stop: int) -> Column:
    """A range of ``promoted_key`` that holds all positions of a route with ``start <= version < stop``.

    Keys carry versions as text, which sorts like the numbers only if they have equally many
    digits.  Otherwise the range is that of the whole route.
    """
    route_prefix = f"{company}#{route}#"
    first, last = str(start), str(stop - 1)
    if start < 0 or len(first) != len(last):
        first = last = ""
    return (F.col("promoted_key") >= route_prefix + first) & (F.col("promoted_key") < C.prefix_successor(route_prefix + last))


def scan_route(salted: DataFrame, company: str, route: str, start: int, stop: int) -> DataFrame:
    """Positions of one route with ``start <= version < stop``, numbered in key order across all salt buckets.

    The key range reaches the Parquet scan, which skips what lies outside it in each bucket.
    The other conditions leave out neighbours, as names may contain the separator themselves.
    """
    wanted = salted.where(history_key_range(company, route, start, stop)).where(
        (F.col("company") == company) & (F.col("route") == route) & (F.col("version") >= start) & (F.col("version") < stop))
    rows = wanted.select("promoted_key", "row_key", "version", "lat", "long")
    return global_row_number(rows, [F.col("promoted_key")], "place").select("place", *rows.columns)


def route_history_scan(spark: SparkSession, tables_dir: str, company: str = "Northline Transit", route: str = "88",
                       start: dt.datetime = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc),
                       stop: dt.datetime = dt.datetime(2024, 3, 17, tzinfo=dt.timezone.utc), buckets: int = 16) -> DataFrame:
    """One route's positions in a week, read from the salted history of all vehicles."""
    table = f"{new_run_dir(spark, 'salted_history')}/history"
    cells = C.declared_cells(cell_mutations(spark, tables_dir), VEHICLE_FAMILIES)
    store_salted_history(vehicle_history(cells), table, buckets)
    return scan_route(spark.read.parquet(table), company, route, *[int(t.timestamp()) * 1_000_000 for t in (start, stop)])


# Equivalent SQL (DuckDB) over ``cell_mutations``: current cells of the declared families.
LATEST_CELLS_SQL = """SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS r
    FROM cell_mutations WHERE family IN ('det', 'loc')) WHERE r = 1"""

_LATEST = "WITH c AS (" + LATEST_CELLS_SQL + ") "

# Equivalent SQL (DuckDB): the cells of row M100-101.
CELLS_GET_SQL = _LATEST + "SELECT family, qualifier, value, version FROM c WHERE row_key = 'M100-101'"

# Equivalent SQL (DuckDB): all current cells numbered in key order.
CELLS_SCAN_SQL = _LATEST + """SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS position,
    row_key, family, qualifier, value, version FROM c"""

# Equivalent SQL (DuckDB): rows whose key starts with M100-1.
CELLS_PREFIX_SCAN_SQL = _LATEST + "SELECT * FROM c WHERE starts_with(row_key, 'M100-1')"

# Equivalent SQL (DuckDB): rows with M120 <= key < M130.
CELLS_RANGE_SCAN_SQL = _LATEST + "SELECT * FROM c WHERE row_key >= 'M120' AND row_key < 'M130'"

# Equivalent SQL (DuckDB): the current route cell of every row.
ROUTE_CELLS_SQL = _LATEST + "SELECT row_key, value, version FROM c WHERE family = 'det' AND qualifier = 'route'"

# Equivalent SQL (DuckDB): current route cells whose value contains 88.
ROUTE_VALUE_FILTER_SQL = _LATEST + """SELECT row_key, value FROM c WHERE family = 'det' AND qualifier = 'route'
    AND regexp_matches(value, '88')"""

# Equivalent SQL (DuckDB): profile of the puts per family and qualifier.
CELLS_DESCRIBE_SQL = """SELECT family, qualifier, count(*)::BIGINT AS puts, count(DISTINCT row_key)::BIGINT AS row_keys,
    family IN ('det', 'loc') AS declared FROM cell_mutations GROUP BY family, qualifier"""

# Equivalent SQL (DuckDB): row keys per current route.
VEHICLES_PER_ROUTE_SQL = _LATEST + """SELECT value AS route, count(*)::BIGINT AS vehicles FROM c
    WHERE family = 'det' AND qualifier = 'route' GROUP BY value"""

# Equivalent SQL (DuckDB) over ``cell_mutations``: each position with what was current at its version.
VEHICLE_HISTORY_SQL = """WITH c AS (SELECT row_key, version, family || ':' || qualifier AS name, max(value) AS value
    FROM cell_mutations WHERE family IN ('det', 'loc') GROUP BY ALL),
h AS (SELECT p.row_key, p.version, c.name, max_by(c.value, c.version) AS value
      FROM (SELECT DISTINCT row_key, version FROM c WHERE name IN ('loc:lat', 'loc:long')) p
      JOIN c ON c.row_key = p.row_key AND c.version <= p.version GROUP BY ALL),
w AS (SELECT row_key, version, max(value) FILTER (WHERE name = 'det:company') AS company,
             max(value) FILTER (WHERE name = 'det:route') AS route, max(value) FILTER (WHERE name = 'loc:lat') AS lat,
             max(value) FILTER (WHERE name = 'loc:long') AS long FROM h GROUP BY row_key, version)
SELECT row_key, version, coalesce(company, '') || '#' || coalesce(route, '') || '#' || version || '#' || row_key AS promoted_key,
       company, route, lat, long FROM w"""

# Equivalent SQL (DuckDB) over ``cell_mutations``: a week of route 88, numbered in key order.
ROUTE_HISTORY_SQL = f"""SELECT row_number() OVER (ORDER BY encode(promoted_key)) AS place, promoted_key, row_key, version, lat, long
FROM ({VEHICLE_HISTORY_SQL}) WHERE company = 'Northline Transit' AND route = '88'
  AND version >= epoch_us(TIMESTAMP '2024-03-10') AND version < epoch_us(TIMESTAMP '2024-03-17')"""
