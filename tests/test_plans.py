"""Physical plans: filters reach the scan, pruning holds, and Python runs only where intended."""

from __future__ import annotations

from plover.plans import events, fires, thumbnails, vehicles, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filters_reach_the_scan(spark, small_tables):
    plan = _plan(vehicles.cells_get(spark, small_tables))
    assert "PushedFilters: [IsNotNull(row_key), In(family, [det,loc]), EqualTo(row_key,M100-101)]" in plan
    plan = _plan(vehicles.cells_prefix_scan(spark, small_tables))
    assert "StringStartsWith(row_key,M100-1)" in plan


def test_fire_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(fires.fire_prefix_area_scan(spark, small_tables))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "area" in scan and "FFMC" not in scan and "temp" not in scan
    assert "EqualTo(month,aug)" in plan


def test_python_only_in_image_decoding(spark, small_tables):
    for df in [words.word_count_normalized_report(spark, small_tables), events.events_per_user(spark, small_tables),
               vehicles.cells_scan(spark, small_tables)]:
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in _plan(thumbnails.thumbnails(spark, small_tables))
