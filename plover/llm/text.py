"""Text helpers shared by the corpus operations."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    ``lower`` would also change letters beyond ASCII, so it serves only texts
    without any; those are the cheap majority.
    """
    return (F.when(text.rlike(r"[^\x00-\x7F]"),
                   F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
            .otherwise(F.lower(text)))


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
