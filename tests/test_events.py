"""Tracking events: strict JSON field text against a plain-Python reading of every message."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from plover.operators.failsafe import EVENT_FIELDS, parse_json_fields
from plover.plans import events


def _reject_constant(name):
    raise ValueError(name)


def python_fields(payload: bytes):
    """(error_kind, field texts) of one payload, by the loader's rules, in plain Python."""
    text = payload.decode("utf-8", "replace")
    try:
        raw = json.loads(text, parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s),
                         parse_constant=_reject_constant)
    except ValueError:
        return "parse", None
    if not isinstance(raw, dict):
        return "parse", None

    def field(v):
        if isinstance(v, tuple):
            return v[1]
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return ""
        return v

    out = {k: field(raw[k]) if k in raw else None for k in EVENT_FIELDS}
    if out["eventType"] is None or out["eventVersion"] is None:
        return "missing_key", None
    return None, out


FIXTURE_PAYLOADS = [
    b'{"eventType":"Login","eventVersion":"V1","userID":"7"}',
    b'{"eventType":"Login","eventVersion":1.0}',
    b'{"eventType":null,"eventVersion":"V1"}',
    b'{"eventType":{"a":1},"eventVersion":"V1"}',
    b'{"eventType":"A","eventType":"B","eventVersion":"V1"}',
    b'{"eventType":"Login"}',
    b'{"eventType":"Login","eventVersion":"V1,"userID":"7"}',
    b'[1]', b'', b'a\xff', b"{'eventType':'x','eventVersion':'V1'}",
    b'{"eventType":"x","eventVersion":"V1"} trailing',
    b'{"eventType":"x","eventVersion":1.50e3,"userID":100042,"deviceType":[1]}',
    b'{"eventType":"x","eventVersion":1.0,"x":{"eventVersion":1.00},"y":[{"userID":3}]}',
    b'{"x":"\\"eventVersion\\":7","eventType":"x","eventVersion":7.0,"userID":12345678901234567890.50}',
    b' {"eventType" : "S\xc3\xa9" , "eventVersion":"V1"} ',
]


def _compare(spark, payloads):
    df = spark.createDataFrame([(str(i), p) for i, p in enumerate(payloads)], "message_id string, payload binary")
    got = {r.message_id: r for r in parse_json_fields(df).collect()}
    for i, p in enumerate(payloads):
        kind, fields = python_fields(p)
        row = got[str(i)]
        assert row.error_kind == kind, (p, row)
        if fields:
            assert {f: row[f] for f in EVENT_FIELDS} == fields, p


def test_fixture_payloads(spark):
    _compare(spark, FIXTURE_PAYLOADS)


def test_every_table_payload_matches_python(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.01/tracking_messages.parquet")
    payloads = [r.payload for r in msgs.select("payload").distinct().collect()]
    _compare(spark, [bytes(p) for p in payloads])


def test_odd_table_payloads_match_python(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/odd/tracking_messages.parquet")
    _compare(spark, [bytes(r.payload) for r in msgs.select("payload").distinct().collect()])


def test_reports_count_each_message_once(spark, small_tables):
    msgs = spark.read.parquet(f"{small_tables}/tracking_messages.parquet")
    distinct_ids = msgs.select("message_id").distinct().count()
    failed = sum(r.messages for r in events.dead_letter_report(spark, small_tables).collect())
    loaded = events.loaded_events(spark, small_tables).count()
    assert failed + loaded == distinct_ids
    per_user = events.events_per_user(spark, small_tables).agg(F.sum("events")).first()[0]
    assert per_user == loaded


def test_failsafe_ingest_stream_equals_batch(spark, small_tables):
    out = events.failsafe_ingest(spark, small_tables)
    msgs = spark.read.parquet(f"{small_tables}/tracking_messages.parquet")
    assert out.count() == msgs.select("message_id").distinct().count()
    assert out.where(F.col("original").isNull()).count() == 0
    good = out.where(F.col("error_kind").isNull()).count()
    assert good == events.loaded_events(spark, small_tables).count()


def test_user_function_marks_only_its_rows(spark, small_tables):
    out = events.failsafe_user_function(spark, small_tables)
    rows = out.collect()
    assert all((r.user_number is None) == (r.error_kind is not None) for r in rows)
    assert {r.error_kind for r in rows} <= {None, "parse", "missing_key", "user_function"}


def test_window_counts_stream_equals_batch(spark, small_tables):
    streamed = {(r.window_start, r.eventType): r.events
                for r in events.event_counts_per_window(spark, small_tables).collect()}
    loaded = events.loaded_events(spark, small_tables)
    batch = (loaded.groupBy(F.window("publish_time", "5 minutes").start.alias("ws"), "eventType").count())
    assert streamed == {(r.ws, r.eventType): r["count"] for r in batch.collect()}


def test_canonical_json_layout(spark, small_tables):
    rows = events.event_to_json_canonical(spark, small_tables).collect()
    loaded = {r.message_id: r for r in events.loaded_events(spark, small_tables).collect()}
    assert len(rows) == len(loaded)
    for r in rows[:500]:
        obj = json.loads(r.json)
        src = loaded[r.message_id]
        expected = {k: src[k] for k in EVENT_FIELDS if src[k] is not None}
        assert obj == expected and list(obj)[:2] == ["eventType", "eventVersion"]
        assert " " not in r.json.replace(" ", "") and ": " not in r.json


def test_python_function_load(spark, small_tables):
    rows = {r.message_id: r for r in events.failsafe_python_function(spark, small_tables).collect()}
    loaded = events.loaded_events(spark, small_tables).collect()
    for r in loaded:
        row = rows.pop(r.message_id)
        try:
            assert row.version_number == events.version_number(r.asDict()) and row.error_kind is None
        except (LookupError, ValueError) as error:
            assert (row.error_kind, row.error_type, row.error_message) == ("user_function", type(error).__name__, str(error))
            assert row.error_type in row.stacktrace and str(error) in row.stacktrace
    assert {(r.error_kind in ("parse", "missing_key"), r.stacktrace) for r in rows.values()} == {(True, None)}


def test_repaired_dead_letters_load_once(spark, scratch):
    fixed = b'{"eventType":"Login","eventVersion":"V1,"userID":"7"}'  # broken on purpose, as are the others
    letters = [("1", fixed, "parse"), ("2", b'{"eventType":"Login","eventVersion":"V1}', "parse"),
               ("3", b'{"eventType":"Login","eventVersion":"V1} ', "parse"), ("4", b'{"eventType":"a"}', "missing_key")]
    (spark.createDataFrame(letters, "message_id string, original binary, error_kind string")
     .write.parquet(f"{scratch}/dead/batch_id=0"))
    for _ in range(2):
        events.dead_letter_replay_job(spark, f"{scratch}/dead", f"{scratch}/events")
        rows = spark.read.parquet(f"{scratch}/events").orderBy("message_id").collect()
        assert [(r.message_id, r.eventVersion, r.userID) for r in rows] == [("1", "V1", "7"), ("2", "V1", None)]
        assert bytes(rows[0].original) == fixed


def test_subscriptions_keep_their_own_place(spark, small_tables):
    rows = events.subscription_ingest(spark, small_tables).collect()
    by_name = {name: {r.message_id: r for r in rows if r.subscription == name} for name in ("events", "audit")}
    first = {}
    for r in events.tracking_messages(spark, small_tables).collect():
        if r.message_id not in first or r.arrival_time < first[r.message_id].arrival_time:
            first[r.message_id] = r
    assert len(rows) == 2 * len(first)
    for key, r in first.items():
        for name, got in by_name.items():
            late = r.arrival_time >= events.SUBSCRIPTION_STOP.replace(tzinfo=None)
            assert got[key].run == (2 if late and name == "audit" else 1)
            assert (got[key].payload, got[key].origin) == (r.payload, (r.attributes or {}).get("origin"))


def test_messages_delivered_a_month_late_are_kept_once(spark, small_tables, scratch):
    """A second file holds a message from a month earlier and a copy of one that is already loaded."""
    payload = F.lit('{"eventType":"Login","eventVersion":"V1"}').cast("binary")
    at = F.lit("2024-03-30 00:00:00").cast("timestamp")
    rows = spark.range(3).select(F.col("id").cast("string").alias("message_id"), payload.alias("payload"),
                                 F.lit(None).cast("map<string,string>").alias("attributes"), at.alias("publish_time"), at.alias("arrival_time"))
    out = [f"{scratch}/{name}" for name in ("topic", "events", "dead", "checkpoint")]
    rows.where("message_id > 0").write.parquet(out[0])
    events.failsafe_ingest_job(spark, *out)
    month = F.expr("INTERVAL 30 DAYS")
    early = rows.where("message_id < 2").withColumn("publish_time", at - month).withColumn("arrival_time", at - month)
    early.write.mode("append").parquet(out[0])
    events.failsafe_ingest_job(spark, *out)
    assert sorted(r.message_id for r in spark.read.parquet(out[1]).collect()) == ["0", "1", "2"]
