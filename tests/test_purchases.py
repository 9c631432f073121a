"""Purchases: value rules, message round trip and the documented reports."""

from __future__ import annotations

import datetime as dt
import json

from plover.plans import purchases


ROWS = [  # made-up purchase rows for the test
    ("1", "Lamp", "12.50", "Germany", "2019-10-16"),
    ("1", "Lamp", "12.50", "Germany", "2019-10-16"),
    ("2", "Desk", " 9 ", "Germany", "2019-10-15"),
    ("3", "Chair", "100", "Germany", "2020-01-01"),
    ("4", "Pen", "$12.50", "Germany ", "2020-01-01"),
    ("5", "Cup", "12,50", None, "2019-02-30"),
    ("6", "Mug", "", None, ""),
    ("7", "Bowl", "N/A", "germany", "10/16/2019"),
    ("8", "Vase", "1e2", "Germany", "2019-12-01"),
    ("9", "Ágata", "100", "Germany", "2019-12-02"),
]


def _write(spark, tmp):
    df = spark.createDataFrame(ROWS, "id string, product string, amount string, country string, date string")
    df.write.mode("overwrite").parquet(f"{tmp}/purchase_rows.parquet")
    return tmp


def test_load_and_dead_letters(spark, scratch):
    d = _write(spark, scratch)
    loaded = {(r.id, r.amount, r.date) for r in purchases.purchases_ingest(spark, d).collect()}
    assert ("2", 9.0, dt.date(2019, 10, 15)) in loaded and ("6", None, None) in loaded
    assert ("8", 100.0, dt.date(2019, 12, 1)) in loaded
    dead = sorted((r.id, r.reason) for r in purchases.purchase_dead_letters(spark, d).collect())
    assert dead == [("4", "amount"), ("5", "amount,date"), ("7", "amount,date")]
    assert purchases.purchases_ingest(spark, d).count() + len(dead) == len(ROWS)


def test_reports(spark, scratch):
    d = _write(spark, scratch)
    by_country = {r.country: r.purchases for r in purchases.purchases_by_country(spark, d).collect()}
    assert by_country[None] == 0 and by_country["Germany"] == 6
    top = [(r.position, r.product, r.amount) for r in purchases.top_purchases(spark, d).orderBy("position").collect()]
    assert top == [(1, "Chair", 100.0), (2, "Vase", 100.0), (3, "Ágata", 100.0), (4, "Lamp", 12.5),
                   (5, "Lamp", 12.5)]
    best = purchases.most_expensive_purchase(spark, d).collect()
    assert [(r.product, r.amount) for r in best] == [("Chair", 100.0)]
    stream = {r.country: r.purchases for r in purchases.purchases_by_country_stream(spark, d).collect()}
    assert stream == by_country


def test_messages_keep_fields_and_order(spark, scratch):
    d = _write(spark, scratch)
    for r in purchases.purchases_to_messages(spark, d).collect():
        obj = json.loads(r.payload)
        assert list(obj) == ["id", "product", "amount", "country", "date"]
        assert obj["id"] == r.id
    assert purchases.purchases_to_messages(spark, d).count() == len(ROWS)


def test_csv_job(spark, scratch):
    src = f"{scratch}/p.csv"
    with open(src, "w", encoding="utf-8") as fh:
        fh.write('id,product,amount,country,date\n1,"Lamp, big",12.50,Germany,2019-10-16\n2,Cup,$3,,2019-01-01\n')
    out = [f"{scratch}/{name}" for name in ("topic", "table", "dead", "checkpoint")]
    purchases.purchases_ingest_job(spark, src, *out)
    table = spark.read.parquet(f"{scratch}/table").collect()
    assert [(r.product, r.amount, r.country) for r in table] == [("Lamp, big", 12.5, "Germany")]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/dead").collect()] == ["amount"]
    for loads in (2, 3):  # each load adds the rows of its file and nothing else
        purchases.purchases_ingest_job(spark, src, *out)
        assert spark.read.parquet(f"{scratch}/table").count() == spark.read.parquet(f"{scratch}/dead").count() == loads


def test_country_filter_reaches_the_scan(spark, small_tables):
    filtered = purchases.purchases_filter(purchases.load_purchases(spark, small_tables))
    assert "EqualTo(country,Germany)" in filtered._jdf.queryExecution().executedPlan().toString()


def test_preview_rows_are_loaded_rows(spark, small_tables):
    loaded = [tuple(r) for r in purchases.purchases_ingest(spark, small_tables).collect()]
    preview = [tuple(r) for r in purchases.table_preview(spark, small_tables).collect()]
    assert len(preview) == min(1000, len(loaded))
    from collections import Counter
    have = Counter(loaded)
    assert all(have[row] >= n for row, n in Counter(preview).items())
    ordered = purchases.table_preview(spark, small_tables, 5, ["id"]).collect()
    assert [r.id for r in ordered] == sorted(r[0] for r in loaded)[:5]
