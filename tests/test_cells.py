"""Wide-column cells: scans against plain lookups, scan laws and the fire load."""

from __future__ import annotations

import random
import re

from plover.operators import cells as C
from plover.plans import fires, vehicles

SCHEMA = "row_key string, family string, qualifier string, value string, version long"


def _latest(spark, rows):
    return C.resolve_versions(C.declared_cells(spark.createDataFrame(rows, SCHEMA), vehicles.VEHICLE_FAMILIES))


def test_scans_equal_plain_lookups(spark):
    rng = random.Random(21)  # puts made up at random
    puts = [("".join(rng.choice("ab#") for _ in range(rng.randint(1, 4))), *rng.choice([("det", "route"), ("det", "company"), ("loc", "lat"), ("metrics", "speed")]),
             str(rng.randint(0, 300)), rng.randint(1, 9)) for _ in range(400)]
    current = {}
    for key, family, qualifier, value, version in puts:
        if family in vehicles.VEHICLE_FAMILIES:
            cell = (key, family, qualifier)
            current[cell] = max(current.get(cell, (0, "")), (version, value))
    rows = sorted((*cell, value, version) for cell, (version, value) in current.items())
    cells = _latest(spark, puts).cache()
    some = lambda test: [r for r in rows if test(*r)]
    assert list(map(tuple, C.cells_scan(cells).collect())) == rows
    for found, expected in [(C.cells_get(cells, "ab"), some(lambda k, *_: k == "ab")), (C.cells_prefix_scan(cells, "a#"), some(lambda k, *_: k.startswith("a#"))),
                            (C.cells_range_scan(cells, "a", "ba"), some(lambda k, *_: "a" <= k < "ba")),
                            (C.cells_select_columns(cells, ["det:route", "loc"]), some(lambda k, f, q, *_: f == "loc" or q == "route")),
                            (C.cells_value_filter(cells, "2.$"), some(lambda k, f, q, v, n: re.search("2.$", v)))]:
        assert expected and sorted(map(tuple, found.collect())) == expected


def test_ties_and_prefix_range_law(spark, small_tables):
    tie = _latest(spark, [("k", "det", "route", "a", 5), ("k", "det", "route", "b", 5), ("k", "det", "route", "z", 4)])
    assert [(r.value, r.version) for r in tie.collect()] == [("b", 5)]
    cells = vehicles.latest_cells(spark, small_tables)
    prefix = sorted(map(tuple, C.cells_prefix_scan(cells, "M100-1").collect()))
    ranged = sorted(map(tuple, C.cells_range_scan(cells, "M100-1", C.prefix_successor("M100-1")).collect()))
    assert prefix == ranged


def test_upsert_equals_all_at_once(spark, small_tables):
    merged = sorted(map(tuple, vehicles.vehicle_cells_upsert(spark, small_tables).collect()))
    direct = sorted(map(tuple, vehicles.vehicle_cells_latest(spark, small_tables).collect()))
    assert merged == direct


def test_fire_cells(spark, small_tables):
    cells = fires.wide_column_load(spark, small_tables)
    records = spark.read.parquet(f"{small_tables}/fire_records.parquet")
    assert cells.count() == 9 * records.count()
    keys = cells.select("line_no", "row_key").distinct().collect()
    assert len({r.row_key for r in keys}) == len(keys) == records.count()
    sample = records.first()
    got = {(r.family, r.qualifier): r.value for r in cells.where(f"line_no = {sample.line_no}").collect()}
    assert got[("fwi", "ffmc")] == sample.FFMC and got[("metric", "RH")] == sample.RH
    key = next(r.row_key for r in keys if r.line_no == sample.line_no)
    assert key.startswith(f"{sample.X}#{sample.Y}#{sample.month}#{sample.day}#") and len(key.split("#")[-1]) == 8


def test_fire_csv_reload_adds_nothing(spark, scratch):
    src = f"{scratch}/f.csv"  # a record made up for the test, twice
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("X,Y,month,day,FFMC,DMC,DC,ISI,temp,RH,wind,rain,area\n"
                 "4,3,jul,sun,61.5,12.5,208.25,3.5,19.5,33,2.5,0,1.75\n4,3,jul,sun,61.5,12.5,208.25,3.5,19.5,33,2.5,0,1.75\n")
    fires.wide_column_load_job(spark, src, f"{scratch}/cells")
    first = spark.read.parquet(f"{scratch}/cells").count()
    fires.wide_column_load_job(spark, src, f"{scratch}/cells")
    assert first == 18 and spark.read.parquet(f"{scratch}/cells").count() == 18


def test_prefix_scans_equal_full_filter(spark, small_tables):
    from pyspark.sql import functions as F
    cells = fires.wide_column_load(spark, small_tables)
    for prefix in ["2#2#aug#", "2#2#a", "7#", "2#2#aug#5", ""]:
        full = sorted(map(tuple, cells.where(F.col("row_key").startswith(prefix)).collect()))
        fast = sorted(map(tuple, fires.prefix_cells(spark, small_tables, prefix).collect()))
        assert full == fast, prefix
    area = fires.fire_prefix_area_scan(spark, small_tables).collect()
    assert all(r.row_key.startswith("2#2#aug#") for r in area)


def test_keys_have_eight_digits_that_differ(spark):
    from plover.functions.keys import hex_suffix
    lines = spark.range(4294967290, 4294967290 + 1000)  # around 2 ** 32
    keys = [r[0] for r in lines.select(hex_suffix("id")).collect()]
    assert len(set(keys)) == 1000 and all(re.fullmatch("[0-9a-f]{8}", k) for k in keys)
