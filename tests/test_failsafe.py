"""Failsafe hooks and event JSON helpers."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from plover.operators.failsafe import failsafe_apply_python, failsafe_wrap, parse_json_fields
from plover.plans.events import event_to_json, user_number


def _parsed(spark):
    payloads = [b'{"eventType":"A","eventVersion":"V1","userID":"12"}',
                b'{"eventType":"A","eventVersion":"V1","userID":"x1"}',
                b'{"eventType":"A","eventVersion":"V1"}', b"not json"]
    df = spark.createDataFrame([(str(i), p) for i, p in enumerate(payloads)], "message_id string, payload binary")
    return parse_json_fields(df)


def test_python_function_failures_stay_on_their_rows(spark):
    def to_int(event):
        return int(event["userID"])  # raises on None and on non-digits

    out = failsafe_apply_python(_parsed(spark), to_int, ["userID"], "user_number", "bigint")
    rows = {r.message_id: r for r in out.collect()}
    assert rows["0"].user_number == 12 and rows["0"].error_kind is None
    assert rows["1"].error_kind == "user_function" and "invalid literal" in rows["1"].error_message
    assert "Traceback" in rows["1"].stacktrace and rows["1"].error_type == "ValueError"
    assert rows["2"].error_kind == "user_function"
    assert rows["3"].error_kind == "parse" and rows["3"].stacktrace is None


def test_column_function(spark):
    rows = {r.message_id: r for r in _parsed(spark).select(
        "message_id", user_number(F.col("userID")).alias("n")).collect()}
    assert rows["0"].n == 12 and rows["1"].n is None and rows["2"].n is None


def test_failsafe_wrap_keeps_original(spark):
    df = spark.createDataFrame([("1", b"a\xffb")], "message_id string, payload binary")
    rec = failsafe_wrap(df).first().record
    assert rec.original == bytearray(b"a\xffb") and rec.current == "a�b" and rec.error_message is None


def test_event_to_json_puts_fixed_keys_first(spark):
    df = spark.createDataFrame([("Login", "V1", {"userID": "7", "eventType": "x", "deviceType": "Web"})],
                               "t string, v string, a map<string,string>")
    text = df.select(event_to_json(F.col("t"), F.col("v"), F.col("a")).alias("j")).first().j
    obj = json.loads(text)
    assert list(obj)[:2] == ["eventType", "eventVersion"] and obj["eventType"] == "Login"
    assert obj["userID"] == "7" and obj["deviceType"] == "Web" and len(obj) == 4
