"""JSON messages loaded into columns that the caller declares.

Any schema of strings, numbers, decimals, booleans, dates, timestamps and nested fields
will do.  A value loads only if the declared type holds it exactly.  Every field that
does not fit is named, nested ones by their path, and none is silently turned to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.functions.json import is_json_object_text, payload_text, strict_json
from plover.functions.values import PLAIN_DECIMAL, date_value, trim_spaces

# The name under which a message that is no JSON object is reported.
WHOLE_MESSAGE = "$"

_INTEGER = r"^[+-]?[0-9]+\z"


def exact_decimal(text: Column, kind: T.DecimalType) -> Column:
    """The decimal that a plain number stands for; NULL if ``kind`` would have to round or cut it."""
    sign = F.regexp_extract(text, "^[+-]?", 0)
    fraction = F.regexp_extract(text, r"\.([0-9]+)", 1)
    power = F.regexp_extract(text, "[eE](.+)$", 1)
    digits = F.ltrim(F.concat(F.regexp_extract(text, "^[+-]?([0-9]+)", 1), fraction), F.lit("0"))
    kept = F.rtrim(digits, F.lit("0"))
    scale = F.length(fraction) - (F.length(digits) - F.length(kept)) - F.when(power == "", 0).otherwise(power.try_cast("int")).cast("long")
    value = F.concat(sign, kept, F.lit("E"), (-scale).cast("string")).try_cast(kind)
    return F.when(text.rlike(PLAIN_DECIMAL), F.when(kept == "", F.lit(0).cast(kind)).when(scale <= kind.scale, value))


def exact_value(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``, NULL if it does not fit."""
    if isinstance(kind, T.DecimalType):
        return exact_decimal(text, kind)
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(_INTEGER), text.try_cast(kind))
    if isinstance(kind, T.FractionalType):
        number = text.try_cast(kind)
        return F.when(text.rlike(PLAIN_DECIMAL) & (F.abs(number) < float("inf")), number)
    if isinstance(kind, T.DateType):
        return date_value(text)
    if isinstance(kind, T.BooleanType):
        return F.when(text.isin("true", "false"), text == "true")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.when(date_value(F.substring(text, 1, 10)).isNotNull(), text.try_cast(kind))
    raise ValueError(f"columns of type {kind.simpleString()} can't be declared")


def _load(doc: Column, path: str, name: str, kind: T.DataType) -> tuple[Column, list[Column]]:
    """The value at ``path`` and, for each field in it, its ``name`` if it does not fit."""
    found = F.try_variant_get(doc, path, "variant")
    shape = F.schema_of_variant(found)
    absent = found.isNull() | F.is_variant_null(found)
    nested = shape.startswith("OBJECT") | shape.startswith("ARRAY")
    if isinstance(kind, T.StructType):
        fields = [_load(doc, f"{path}['{f.name}']", f"{name}.{f.name}", f.dataType) for f in kind.fields]
        value = F.when(shape.startswith("OBJECT"), F.struct(*[v.alias(f.name) for f, (v, _) in zip(kind.fields, fields)]))
        return value, [F.when(~absent & ~shape.startswith("OBJECT"), F.lit(name)), *[m for _, misfits in fields for m in misfits]]
    text = F.try_variant_get(doc, path, "string")
    if isinstance(kind, T.StringType):
        return text, [F.when(nested, F.lit(name))]
    text = trim_spaces(text)
    value = exact_value(text, kind)
    return F.when(~nested, value), [F.when(nested | (~absent & (text != "") & value.isNull()), F.lit(name))]


def load_declared(messages: DataFrame, schema: T.StructType, payload: str = "payload") -> DataFrame:
    """Add ``loaded``, a struct of ``schema``, and ``misfits``, the names of the fields that do not fit.

    String columns take their text unchanged.  For other types, surrounding spaces are
    ignored, and an empty text, null or an absent key gives NULL.  ``loaded`` is NULL if any
    field does not fit.  A message that is not one JSON object has the single misfit ``$``.
    Field names must not hold a single quotation mark.
    """
    text = payload_text(payload)
    parsed = messages.withColumn("_doc", F.when(is_json_object_text(text), strict_json(text)))
    columns = [_load(F.col("_doc"), f"$['{f.name}']", f.name, f.dataType) for f in schema.fields]
    misfits = F.array_compact(F.array(F.when(F.col("_doc").isNull(), F.lit(WHOLE_MESSAGE)), *[m for _, found in columns for m in found]))
    row = F.struct(*[value.alias(f.name) for f, (value, _) in zip(schema.fields, columns)])
    return (parsed.withColumn("misfits", misfits)
            .withColumn("loaded", F.when(F.size("misfits") == 0, row)).drop("_doc"))
