"""Salted keys and range scans of the salted history table."""

from __future__ import annotations

from pyspark.sql import functions as F

from plover.plans import vehicles


def test_scan_equals_the_unsalted_table_for_any_number_of_buckets(spark, scratch):
    routes = [("North", "8"), ("North", "88"), ("North#8", "8"), ("North", "8#8"), ("", "8")]  # names that share key prefixes
    rows = [(f"v{i % 3}", v, c, r, "1", "2") for c, r in routes for i, v in enumerate([5, 98, 99, 100, 101, 998, 1000, 1001, 9990])]
    history = spark.createDataFrame(rows, "row_key string, version long, company string, route string, lat string, long string")
    history = history.withColumn("promoted_key", F.concat_ws("#", "company", "route", "version", "row_key"))
    for buckets in (1, 3, 16):
        vehicles.store_salted_history(history, f"{scratch}/{buckets}", buckets)
        salted = spark.read.parquet(f"{scratch}/{buckets}")
        for start, stop in [(99, 101), (100, 999), (0, 10 ** 6), (100, 100)]:
            keys = sorted(f"{c}#{r}#{v}#{k}" for k, v, c, r, *_ in rows if (c, r) == ("North", "8") and start <= v < stop)
            found = vehicles.scan_route(salted, "North", "8", start, stop).collect()
            assert sorted((r.place, r.promoted_key) for r in found) == list(enumerate(keys, 1))


def test_scan_reads_little_but_the_key_range(spark, scratch):
    n = 400_000
    history = spark.range(n, 2 * n).select(F.lit("v").alias("row_key"), F.col("id").alias("version"), F.lit("c").alias("company"), F.lit("r").alias("route"),
                                           F.lit("1").alias("lat"), F.lit("2").alias("long"), F.format_string("c#r#%d#v", "id").alias("promoted_key"))
    vehicles.store_salted_history(history, f"{scratch}/h", 4)
    wanted = spark.read.parquet(f"{scratch}/h").where(vehicles.history_key_range("c", "r", n + 10, n + 20))
    assert len(wanted.collect()) == 10
    scan = wanted._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().get("numOutputRows").get().value() < n / 3


def test_salted_keys_spread_and_keep_the_key(spark, small_tables):
    rows = vehicles.salted_keys(spark, small_tables).collect()
    keys = {r.row_key for r in vehicles.cell_mutations(spark, small_tables).collect()}
    assert {r.row_key for r in rows} == keys and len(rows) == len(keys)
    assert all(r.salted_key == f"{r.bucket:02d}#{r.row_key}" and 0 <= r.bucket < 16 for r in rows)
    assert len({r.bucket for r in rows}) > 1
