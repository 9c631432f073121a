"""Approximate distinct counts: within 5% of exact for every group, small groups exact."""

from __future__ import annotations

from pyspark.sql import functions as F
from plover.plans import events, words


def test_reports_within_bound(spark, small_tables):
    exact = {(r.day, r.deviceType): r.users for r in events.active_users_daily(spark, small_tables).collect()}
    approx = {(r.day, r.deviceType): r.users for r in events.active_users_daily_approx(spark, small_tables).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    per_language = (words.word_count_by_language(spark, small_tables).groupBy("language")
                    .agg(F.count(F.lit(1)).alias("n")).collect())
    estimates = {r.language: r.distinct_words for r in words.distinct_words_approx(spark, small_tables).collect()}
    assert all(abs(estimates[r.language] - r.n) <= 0.05 * r.n for r in per_language)
