"""Messages loaded into declared columns: exact values, named misfits, and restarts."""

from __future__ import annotations

import json
import random
import uuid
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.operators.declared import exact_decimal, load_declared
from plover.plans.declared_load import declared_load_job
from plover.plans.purchases import publish_messages


def test_decimals_are_exact_or_refused(spark):
    rng = random.Random(5)
    numbers = ["0", "-0.00", "1.500", "1.505", "15e-1", "15e-3", "1e7", "1e8", "0e99999999999", "1e99999999999", "99999999.99", "100000000.00",
               "1." + "0" * 60, "x", "1.", ".5", " 1", *(f"{rng.choice(['', '+', '-'])}{rng.randint(0, 10 ** 9)}.{rng.randint(0, 2000)}e{rng.randint(-4, 3)}" for _ in range(300))]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", exact_decimal(F.col("n"), T.DecimalType(10, 2)).alias("d")).collect()
    for n, d in rows:
        plain = n not in ("x", "1.", ".5", " 1", "0e99999999999", "1e99999999999")
        exact = Decimal(n) if plain else Decimal(0) if n == "0e99999999999" else None
        fits = exact is not None and abs(exact) < 10 ** 8 and exact * 100 == int(exact * 100)
        assert d == (exact if fits else None), n


def test_misfits_are_named_by_path(spark):
    schema = T.StructType.fromDDL("n int, on boolean, at timestamp, name string, `in` struct<day: date, deep: struct<x: double>>")
    cases = {  # messages made up for the test
        '{"n": "7", "on": true, "at": "2024-02-03 04:05:06", "name": " a ", "in": {"day": "2024-02-29", "deep": {"x": 1.5}}}': [],
        '{"n": " ", "name": "", "in": null}': [], "{}": [],
        '{"n": 3000000000, "on": "yes", "at": "soon", "name": {"a": 1}, "in": {"day": "2023-02-29", "deep": {"x": "1e999"}}}':
            ["n", "on", "at", "name", "in.day", "in.deep.x"],
        '{"n": [1], "in": "text"}': ["n", "in"], "[1]": ["$"], '{"n": 1} x': ["$"], "": ["$"]}
    rows = load_declared(spark.createDataFrame([(c.encode(),) for c in cases] + [(None,)], "payload binary"), schema).collect()
    for row in rows:
        expected = ["$"] if row.payload is None else cases[row.payload.decode()]
        assert row.misfits == expected and (row.loaded is None) == bool(expected)
    first = rows[0].loaded
    assert (first.n, first.on, first.name, str(first["in"].day), first["in"].deep.x) == (7, True, " a ", "2024-02-29", 1.5)
    assert (rows[1].loaded.n, rows[1].loaded.name, rows[1].loaded["in"]) == (None, "", None)


def test_named_table_is_appended_to_after_a_restart(spark, scratch):
    table = f"orders_{uuid.uuid4().hex[:8]}"
    out = [f"{scratch}/topic", table, "n int", f"{scratch}/dead", f"{scratch}/checkpoint", f"{scratch}/table"]
    for part in (range(0, 5), range(5, 9)):
        publish_messages(spark.createDataFrame([(str(i), json.dumps({"n": i if i % 4 else "?"})) for i in part], "id string, payload string"), out[0])
        declared_load_job(spark, *out)
        declared_load_job(spark, *out)  # nothing new
    assert sorted(r.n for r in spark.table(table).collect()) == [1, 2, 3, 5, 6, 7]
    dead = spark.read.parquet(f"{scratch}/dead").collect()
    assert sorted(r.message_id for r in dead) == ["0", "4", "8"] and {bytes(r.original) for r in dead} == {b'{"n": "?"}'}
