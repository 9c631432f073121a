"""JSON text of messages: decoding, strict parsing and field text.

A payload is decoded as UTF-8 with every invalid sequence replaced by U+FFFD
and parsed as strict JSON (RFC 8259: double quotes only, no trailing content,
no NaN, no leading zeros, no raw control characters).  Spark's ``parse_json``
enforces the grammar of a value but ignores text after it, so a payload is
accepted only when it also parses wrapped as ``[payload]`` and as
``{"k": payload}``: any text after the value breaks one of the two wrappers.

The text of a field follows the loader's rules: a string's value, a number
or boolean exactly as written, ``'null'`` for JSON null and ``''`` for an
object or array.  With duplicate keys the last one wins, which needs the
session setting applied by :func:`plover.session.configure_json`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space.
_JSON_SPACE = "[ \\t\\n\\r]"

# The tokens of a JSON text: strings, single punctuation characters, and numbers or names.
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^\s{}\[\],:"]+'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(payload: Column | str) -> Column:
    """Decode message bytes as UTF-8, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def strict_json(text: Column | str) -> Column:
    """The parsed VARIANT of ``text`` when it is exactly one strict JSON value, else NULL."""
    text = _col(text)
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(as_element.isNotNull(), F.try_variant_get(as_member, "$.k", "variant"))


def is_json_object_text(text: Column | str) -> Column:
    """True when the first non-blank character of ``text`` opens an object."""
    return _col(text).rlike(f"^{_JSON_SPACE}*\\{{")


def _written_value(text: Column, key: str) -> Column:
    """The last value of the top-level field ``key`` as written, for values of a single token."""
    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("is_value"), F.lit("").alias("name"),
                     F.lit(None).cast("string").alias("found"))

    def step(seen, token):
        top = seen["depth"] == 1
        depth = seen["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        name = F.when(top & ~seen["is_value"] & token.startswith('"'), token).otherwise(seen["name"])
        found = F.when(top & seen["is_value"] & (seen["name"] == f'"{key}"'), token).otherwise(seen["found"])
        return F.struct(depth.alias("depth"), (top & (token == ":")).alias("is_value"), name.alias("name"),
                        found.alias("found"))

    return F.aggregate(F.regexp_extract_all(text, F.lit(_JSON_TOKEN), F.lit(0)), start, step)["found"]


def field_text(doc: Column, text: Column | str, key: str) -> Column:
    """Text of the top-level field ``key`` of the parsed object ``doc``.

    NULL when the key is absent.  ``text`` is the JSON source of ``doc``; the
    text of a number is taken from it so that ``1.0`` or ``1.50`` keep their
    written form.
    """
    text = _col(text)
    value = F.try_variant_get(doc, f"$['{key}']", "variant")
    kind = F.schema_of_variant(value)
    number_text = F.coalesce(_written_value(text, key), F.try_variant_get(value, "$", "string"))
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(value), F.lit("null"))
            .when(kind == "STRING", F.try_variant_get(value, "$", "string"))
            .when(kind == "BOOLEAN", F.try_variant_get(value, "$", "string"))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
            .otherwise(number_text))
