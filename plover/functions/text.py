"""Tokenizers and word normalisation for the word-count jobs.

Both tokenizers reproduce the behaviour of Java's ``String.split(regex)``:
leading and interior empty tokens are kept, trailing empty tokens are
dropped, an empty line yields one empty token and a line made only of
separators yields none.  Everything runs as built-in Spark expressions, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the letter tokenizer: any run of characters that are not
# Unicode letters (general category L).
NON_LETTER_RUN = r"[^\p{L}]+"

# Separator of the white-space tokenizer: exactly one of space, tab, line
# feed, vertical tab, form feed or carriage return.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"

# The eleven punctuation characters deleted from normalised words.
PUNCTUATION = "(),.\"':;-?!"

# Words dropped by the normalised word count.
STOPWORDS = ["am", "are", "is", "i", "you", "me", "he", "she", "they", "them", "was",
             "were", "from", "in", "of", "to", "be", "him", "her", "us", "and", "or"]


def split_like_java(line: Column | str, separator: str, character: str) -> Column:
    """Split ``line`` at every match of ``separator`` with Java ``split`` semantics.

    ``character`` matches a single separator character.  Trailing ones are stripped
    before splitting, which removes exactly the trailing empty tokens.  Only the start
    of a run is tried, and a run is never taken apart, so long runs take linear time.
    """
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(line, f"(?<!{character}){character}++\\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, separator, -1)))


def tokenize_letters(line: Column | str) -> Column:
    """Tokens of ``line`` split at runs of non-letters; case and accents kept."""
    return split_like_java(line, NON_LETTER_RUN, r"[^\p{L}]")


def tokenize_whitespace(line: Column | str) -> Column:
    """Tokens of ``line`` split at each single ASCII white-space character."""
    return split_like_java(line, ASCII_WHITESPACE, ASCII_WHITESPACE)


def lowercase(word: Column | str) -> Column:
    """Locale-independent lower-casing of a token."""
    return F.lower(F.col(word) if isinstance(word, str) else word)


def strip_punctuation(word: Column | str) -> Column:
    """Delete every occurrence of the eleven punctuation characters."""
    return F.translate(F.col(word) if isinstance(word, str) else word, PUNCTUATION, "")


def normalize_word(token: Column | str) -> Column:
    """Lower-case a token, then delete punctuation anywhere in it."""
    return strip_punctuation(lowercase(token))


def is_stopword(word: Column | str, stopwords: list[str] | None = None) -> Column:
    """True when ``word`` equals one of the stop words exactly."""
    word = F.col(word) if isinstance(word, str) else word
    return word.isin(stopwords if stopwords is not None else STOPWORDS)


def format_counts(word: Column | str, count: Column | str, separator: str) -> Column:
    """Render a count as one text line, such as ``word: 3`` or ``word --> 3``."""
    word = F.col(word) if isinstance(word, str) else word
    count = F.col(count) if isinstance(count, str) else count
    return F.concat(word, F.lit(separator), count.cast("string"))


def language_tag(line: Column | str) -> Column:
    """The language of a corpus line: two lower-case ASCII letters before its first tab.

    NULL when the line does not start that way.
    """
    line = F.col(line) if isinstance(line, str) else line
    tag = F.regexp_extract(line, r"^([a-z]{2})\t", 1)
    return F.when(tag != "", tag)


def strip_language_tag(line: Column | str) -> Column:
    """The line without its language tag and the tab after it, when it has one."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.rlike(r"^[a-z]{2}\t"), F.substring(line, 4, 1 << 30)).otherwise(line)
