"""Freeway sensor speeds: the average-speeds table and the lane reports on it.

A sensor lane is the tuple (highway, direction, lane, latitude, longitude).
Readings repeat whole (same reading id, same values) and may arrive late;
every reading counts once however late it is received.  Readings with NULL
or negative speed are not measurements and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.functions.time import utc_hour
from plover.operators.dedup import distinct_rows
from plover.session import new_run_dir
from plover.sources.files import read_table
from plover.sources.messages import named_table_stream, table_stream
from plover.streaming.runner import batch_partition_writer, drain, read_batches, start_foreach_batch

SENSOR_LANE = ["highway", "direction", "lane", "latitude", "longitude"]
READING_COLUMNS = ["reading_id", "observed_at", *SENSOR_LANE, "speed"]

AVERAGE_SPEEDS_SCHEMA = ("window_start timestamp, window_end timestamp, highway int, direction string, "
                         "lane bigint, latitude double, longitude double, average_speed double, "
                         "readings bigint")

_PARTIAL_SCHEMA = ("window_start timestamp, window_end timestamp, highway int, direction string, "
                   "lane bigint, latitude double, longitude double, speed_sum double, readings bigint")

# How long after a reading's arrival a repeated copy is still recognised in a stream.


def valid_readings(readings: DataFrame) -> DataFrame:
    """Distinct readings (copies share every value) with a usable speed."""
    rows = distinct_rows(readings, READING_COLUMNS)
    return rows.where(F.col("speed").isNotNull() & (F.col("speed") >= 0))


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def windowed_partials(readings: DataFrame, size: str = "5 minutes", slide: str | None = None) -> DataFrame:
    """Sum of speeds and number of readings per window and sensor lane."""
    w = F.window("observed_at", size, slide) if slide else F.window("observed_at", size)
    parts = readings.groupBy(w.alias("w"), *SENSOR_LANE).agg(F.sum("speed").alias("speed_sum"),
                                                            F.count(F.lit(1)).alias("readings"))
    return parts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        *SENSOR_LANE, "speed_sum", "readings")


def finish_averages(partials: DataFrame) -> DataFrame:
    """Combine partial sums into ``average_speed`` and ``readings`` per window and lane."""
    total = partials.groupBy("window_start", "window_end", *SENSOR_LANE).agg(
        F.sum("speed_sum").alias("_sum"), F.sum("readings").alias("readings"))
    return total.select("window_start", "window_end", *SENSOR_LANE,
                        (F.col("_sum") / F.col("readings")).alias("average_speed"), "readings")


def average_speeds_batch(spark: SparkSession, tables_dir: str, size: str = "5 minutes",
                         slide: str | None = None) -> DataFrame:
    """The average-speeds table computed in one batch pass."""
    partials = windowed_partials(valid_readings(sensor_readings(spark, tables_dir)), size, slide)
    return finish_averages(partials)


def average_speeds_job(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                       size: str = "5 minutes", slide: str | None = None, table_name: str | None = None,
                       available_now: bool = True) -> None:
    """Stream sensor readings into the average-speeds table.

    Repeated readings are dropped by reading id, which the stream remembers.  Each micro-batch appends partial sums per window and lane;
    :func:`read_average_speeds` combines them, so a reading received days
    late still updates its window, and the stream holds no window state.
    """
    schema = T.StructType([T.StructField("reading_id", T.LongType()),
                           T.StructField("observed_at", T.TimestampType()),
                           T.StructField("received_at", T.TimestampType()),
                           T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
                           T.StructField("highway", T.IntegerType()), T.StructField("direction", T.StringType()),
                           T.StructField("lane", T.LongType()), T.StructField("speed", T.DoubleType())])
    source = (named_table_stream(spark, source_dir, table_name, schema) if table_name
              else table_stream(spark, source_dir, schema))
    stream = source.dropDuplicates(["reading_id"])
    write = batch_partition_writer(table_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(F.col("speed").isNotNull() & (F.col("speed") >= 0))
        write(windowed_partials(ok, size, slide), batch_id)

    drain(start_foreach_batch(stream, sink, checkpoint, available_now=available_now))


def read_average_speeds(spark: SparkSession, table_dir: str) -> DataFrame:
    return finish_averages(read_batches(spark, table_dir, _PARTIAL_SCHEMA))


def average_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed per 5-minute window and sensor lane, maintained by the stream."""
    run = new_run_dir(spark, "average_speeds")
    average_speeds_job(spark, tables_dir, f"{run}/average_speeds", f"{run}/checkpoint",
                       table_name="sensor_readings")
    return read_average_speeds(spark, f"{run}/average_speeds")


def average_speeds_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed per sensor lane over 60-minute windows starting every 5 minutes.

    Every reading belongs to 12 windows; the stream adds its partial sums to
    each of them.
    """
    run = new_run_dir(spark, "average_speeds_sliding")
    average_speeds_job(spark, tables_dir, f"{run}/average_speeds", f"{run}/checkpoint",
                       size="60 minutes", slide="5 minutes", table_name="sensor_readings")
    return read_average_speeds(spark, f"{run}/average_speeds")


def lane_totals_of(table: DataFrame) -> DataFrame:
    """``sum(lane)`` per lane (the documented 'most sensor counts' measure) and the real row count."""
    return (table.groupBy("lane").agg(F.sum("lane").alias("total"), F.count(F.lit(1)).alias("readings"))
            .orderBy(F.col("total").desc()))


def lane_average_speed_of(table: DataFrame) -> DataFrame:
    """Plain mean of ``average_speed`` per lane, each table row weighing the same."""
    return (table.groupBy("lane").agg(F.avg("average_speed").alias("average_speed"))
            .orderBy(F.col("average_speed").desc()))


def lane_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lane_totals_of(average_speeds_batch(spark, tables_dir))


def lane_average_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lane_average_speed_of(average_speeds_batch(spark, tables_dir))


def lane_speed_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of speed per lane (rank error ≤ n / accuracy)."""
    rows = valid_readings(sensor_readings(spark, tables_dir))
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (rows.groupBy("lane").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("lane", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def lane_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per lane and UTC hour of day."""
    rows = valid_readings(sensor_readings(spark, tables_dir)).withColumn("hour", utc_hour("observed_at"))
    return rows.groupBy("lane", "hour").agg(F.avg("speed").alias("average_speed"),
                                            F.count(F.lit(1)).alias("readings"))


# Equivalent SQL (DuckDB) over ``sensor_readings``: distinct usable readings.
_READINGS_SQL = """WITH r AS (SELECT DISTINCT reading_id, observed_at, highway, direction, lane, latitude,
    longitude, speed FROM sensor_readings WHERE speed IS NOT NULL AND speed >= 0) """

# Equivalent SQL (DuckDB): the average-speeds table, 5-minute windows.
AVERAGE_SPEEDS_SQL = _READINGS_SQL + """, w AS (SELECT *, epoch_us(observed_at) // 300000000 * 300000000 AS ws FROM r)
SELECT make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + 300000000) AT TIME ZONE 'UTC' AS window_end,
       highway, direction, lane, latitude, longitude, avg(speed) AS average_speed, count(*)::BIGINT AS readings
FROM w GROUP BY ws, highway, direction, lane, latitude, longitude"""

# Equivalent SQL (DuckDB): 60-minute windows starting every 5 minutes.
AVERAGE_SPEEDS_SLIDING_SQL = _READINGS_SQL + """, w AS (
    SELECT *, epoch_us(observed_at) // 300000000 * 300000000 - k * 300000000 AS ws
    FROM r, range(0, 12) AS g(k))
SELECT make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + 3600000000) AT TIME ZONE 'UTC' AS window_end,
       highway, direction, lane, latitude, longitude, avg(speed) AS average_speed, count(*)::BIGINT AS readings
FROM w GROUP BY ws, highway, direction, lane, latitude, longitude"""

# Equivalent SQL (DuckDB): sum of lane numbers and row count per lane of the average-speeds table.
LANE_TOTALS_SQL = ("WITH t AS (" + AVERAGE_SPEEDS_SQL + ") SELECT lane, sum(lane)::BIGINT AS total, "
                   "count(*)::BIGINT AS readings FROM t GROUP BY lane ORDER BY total DESC")

# Equivalent SQL (DuckDB): mean of average_speed per lane of the average-speeds table.
LANE_AVERAGE_SPEED_SQL = ("WITH t AS (" + AVERAGE_SPEEDS_SQL + ") SELECT lane, avg(average_speed) AS average_speed "
                          "FROM t GROUP BY lane ORDER BY average_speed DESC")

# Equivalent SQL (DuckDB): mean speed per lane and UTC hour of day.
LANE_SPEED_BY_HOUR_SQL = _READINGS_SQL + """SELECT lane, ((epoch_us(observed_at) // 3600000000) % 24)::INTEGER AS hour,
    avg(speed) AS average_speed, count(*)::BIGINT AS readings FROM r GROUP BY ALL"""
