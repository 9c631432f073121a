"""Parsing of text values read from CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# An ISO calendar date written exactly as YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(value: Column | str) -> Column:
    """Remove ASCII spaces (only U+0020) from both ends."""
    return F.trim(_col(value))


def amount_ok(value: Column | str) -> Column:
    """True when the trimmed text is empty or a plain decimal number."""
    t = trim_spaces(value)
    return (t == "") | t.rlike(PLAIN_DECIMAL)


def amount_value(value: Column | str) -> Column:
    """The amount as a double; NULL when empty or unreadable."""
    t = trim_spaces(value)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def date_value(value: Column | str) -> Column:
    """The date of an exact ``YYYY-MM-DD`` text naming a real calendar day, else NULL."""
    t = trim_spaces(value)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def date_ok(value: Column | str) -> Column:
    """True when the trimmed text is empty or a real ``YYYY-MM-DD`` date."""
    t = trim_spaces(value)
    return (t == "") | date_value(value).isNotNull()
