"""Failsafe loading: every message either loads or lands in a dead-letter table.

A failsafe record carries the untouched original payload beside the current
value and an error slot.  Each step only processes rows that have not failed,
and a failure is recorded on its own row, so one bad message never stops a
job.  Good and failed rows together always equal the input rows.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from plover.functions.json import field_text, is_json_object_text, payload_text, strict_json

# Top-level keys of a tracking event, the first two required.
EVENT_FIELDS = ["eventType", "eventVersion", "userID", "deviceType"]
REQUIRED_FIELDS = ["eventType", "eventVersion"]

PARSE_ERROR = "parse"
MISSING_KEY_ERROR = "missing_key"
USER_FUNCTION_ERROR = "user_function"

# What is kept of an exception besides its kind.
ERROR_DETAILS = ("error_type", "error_message", "stacktrace")

_ERROR_MESSAGES = {
    PARSE_ERROR: "payload is not one strict JSON object",
    MISSING_KEY_ERROR: "a required key is missing",
}

FAILSAFE_SCHEMA = T.StructType([
    T.StructField("original", T.BinaryType()),
    T.StructField("current", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("stacktrace", T.StringType()),
])


def failsafe_wrap(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add a ``record`` column: original bytes, decoded current text, no error yet."""
    return messages.withColumn("record", F.struct(
        F.col(payload).alias("original"), payload_text(payload).alias("current"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("string").alias("stacktrace")))


def parse_json_fields(messages: DataFrame, payload: str = "payload",
                      fields: list[str] | None = None, required: list[str] | None = None,
                      text_column: str = "message") -> DataFrame:
    """Decode and strictly parse each payload and extract top-level field text.

    Adds ``text_column`` (the decoded payload), one string column per field,
    and ``error_kind``: ``'parse'`` when the payload is not exactly one JSON
    object, ``'missing_key'`` when a required key is absent, else NULL.  Field
    columns are NULL on failed rows.
    """
    fields = fields or EVENT_FIELDS
    required = REQUIRED_FIELDS if required is None else required
    df = messages.withColumn(text_column, payload_text(payload))
    df = df.withColumn("_doc", F.when(is_json_object_text(text_column), strict_json(text_column)))
    df = df.select("*", *[field_text(F.col("_doc"), text_column, f).alias(f"_{f}") for f in fields])
    missing = F.lit(False)
    for f in required:
        missing = missing | F.col(f"_{f}").isNull()
    code = F.when(F.col("_doc").isNull(), F.lit(1)).when(missing, F.lit(2)).otherwise(F.lit(0))
    df = df.withColumn("error_code", code)
    return df.select(*[c for c in messages.columns if c not in fields], text_column,
                     *[F.when(F.col("error_code") == 0, F.col(f"_{f}")).alias(f) for f in fields],
                     error_kind_of("error_code").alias("error_kind"), "error_code")


def error_kind_of(code: Column | str) -> Column:
    """The error kind named by a load error code (0 = loaded, 1 = parse, 2 = missing key).

    Reports deduplicate on the integer code, which keeps the aggregation on
    fixed-width buffers and keeps row filters above it, so the parse runs once.
    """
    code = F.col(code) if isinstance(code, str) else code
    return F.when(code == 1, F.lit(PARSE_ERROR)).when(code == 2, F.lit(MISSING_KEY_ERROR))


def error_message(kind: Column | str) -> Column:
    """A readable message for an error kind."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    expr = F.lit(None).cast("string")
    for k, text in _ERROR_MESSAGES.items():
        expr = F.when(kind == k, F.lit(f"{k}: {text}")).otherwise(expr)
    return F.coalesce(expr, F.concat(kind, F.lit(": failed")))


def failsafe_apply_column(df: DataFrame, value: Column, target: str,
                          kind: str = USER_FUNCTION_ERROR) -> DataFrame:
    """Add ``value`` as ``target`` on rows that have not failed.

    NULL signals failure (use the ``try_*`` functions for conversions).  It sets
    ``error_kind`` to ``kind`` on that row only.
    """
    ok = F.col("error_kind").isNull()
    df = df.withColumn(target, F.when(ok, value))
    return df.withColumn("error_kind", F.when(ok & F.col(target).isNull(), F.lit(kind)).otherwise(F.col("error_kind")))


def failsafe_apply_python(df: DataFrame, fn: Callable[[dict], object], fields: list[str], target: str,
                          target_type: str, kind: str = USER_FUNCTION_ERROR) -> DataFrame:
    """Apply a Python function to the ``fields`` of each row, given as a dict.

    Rows travel to Python in Arrow batches.  An exception raised by ``fn`` is recorded
    on its row: ``error_kind`` is ``kind``, and ``error_type``, ``error_message`` and
    ``stacktrace`` hold its class name, text and traceback.  The other rows are
    unaffected.  Rows that failed earlier are not passed to ``fn``.
    """
    kept = [f for f in df.schema.fields if f.name not in (target, "error_kind", *ERROR_DETAILS)]
    schema = T.StructType(list(kept))
    for name, data_type in [(target, target_type), *((c, "string") for c in ("error_kind", *ERROR_DETAILS))]:
        schema = schema.add(name, T.DataType.fromDDL(data_type))

    def outcome(values: dict, earlier: str | None) -> tuple:
        if earlier is not None:
            return None, earlier, None, None, None
        try:
            return fn(values), None, None, None, None
        except Exception as error:
            return None, kind, type(error).__name__, str(error), traceback.format_exc()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)
        for batch in batches:
            rows = zip(batch.select(fields).to_pylist(), batch.column("error_kind").to_pylist())
            results = list(zip(*(outcome(*row) for row in rows))) or [()] * 5
            added = [pa.array(c, types.field(len(kept) + k).type) for k, c in enumerate(results)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *added], names=schema.names)

    return df.mapInArrow(run, schema)


def dead_letter_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complementary views: rows without error, and failed rows."""
    return df.where(F.col("error_kind").isNull()), df.where(F.col("error_kind").isNotNull())
