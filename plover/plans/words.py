"""Word frequencies over lines of text.

Two tokenizations are offered:

* letters -- split at runs of non-letters, case kept (``word: count`` output);
* normalized -- split at single ASCII white-space characters, lower-case,
  delete ``( ) , . " ' : ; - ? !`` anywhere, drop 22 stop words
  (``word --> count`` output).

Plan shape: scan, generate (explode), project/filter, partial aggregate, one
exchange on the word, final aggregate.  All expressions are built-in, so the
hot path never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.text import (format_counts, is_stopword, language_tag,
                                   normalize_word, strip_language_tag,
                                   tokenize_letters, tokenize_whitespace)
from plover.operators.counting import count_per_element, top_k
from plover.operators.sketches import approx_distinct
from plover.sinks.files import text_sink
from plover.sources.files import read_table, text_scan


def letter_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per letter-run token of each line (``word``)."""
    return lines.select(F.explode(tokenize_letters(column)).alias("word"))


def normalized_words(lines: DataFrame, column: str = "value", keep: list[str] | None = None,
                     stopwords: list[str] | None = None) -> DataFrame:
    """One row per normalised, non-stop-word token of each line (``word``).

    ``keep`` names columns of ``lines`` carried along with every word.
    """
    keep = keep or []
    tokens = lines.select(*keep, F.explode(tokenize_whitespace(column)).alias("token"))
    words = tokens.select(*keep, normalize_word("token").alias("word"))
    return words.where(~is_stopword("word", stopwords))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Case-sensitive counts of letter-run words: ``(word, count)``."""
    return count_per_element(letter_words(lines, column), "word")


def word_count_normalized(lines: DataFrame, column: str = "value",
                          stopwords: list[str] | None = None) -> DataFrame:
    """Counts of normalised words: ``(word, count)``."""
    return count_per_element(normalized_words(lines, column, stopwords=stopwords), "word")


def word_count_per_language(lines: DataFrame, column: str = "value") -> DataFrame:
    """Normalised word counts per language tag: ``(language, word, count)``.

    The tag is two lower-case letters and a tab at the start of a line; it is
    removed before tokenizing.  Untagged lines form the NULL language.
    """
    tagged = lines.select(language_tag(column).alias("language"),
                          strip_language_tag(column).alias("_rest"))
    words = normalized_words(tagged, "_rest", keep=["language"])
    return words.groupBy("language", "word").agg(F.count(F.lit(1)).alias("count"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").select("value")


def word_count_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter-run word counts over every line of ``text_lines``."""
    return word_count(_lines(spark, tables_dir))


def word_count_normalized_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised word counts over every line of ``text_lines``."""
    return word_count_normalized(_lines(spark, tables_dir))


def word_count_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised word counts per language tag of ``text_lines``."""
    return word_count_per_language(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalised words; ties go to the smaller word."""
    counts = word_count_normalized(_lines(spark, tables_dir))
    best = top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return best.select("rank", "word", "count")


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct normalised words per language tag, without a shuffle of the words."""
    lines = _lines(spark, tables_dir)
    tagged = lines.select(language_tag("value").alias("language"),
                          strip_language_tag("value").alias("_rest"))
    words = normalized_words(tagged, "_rest", keep=["language"])
    return approx_distinct(words, ["language"], "word", "distinct_words")


def heavy_hitter_words_approx(spark: SparkSession, tables_dir: str,
                              share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all normalised tokens, with counts.

    The counts come from the partially aggregated word count, so they carry
    no error at all; the token total is a scalar subquery over the same
    counts, whose shuffle Spark reuses.
    """
    counts = word_count_normalized(_lines(spark, tables_dir))
    total = counts.agg(F.sum("count")).scalar()
    hitters = counts.where(F.col("count") >= total * F.lit(share))
    return hitters.select("word", F.col("count").cast("double").alias("count"))


def word_count_letters_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Read text files, count letter-run words and write ``word: count`` lines."""
    counts = word_count(text_scan(spark, input_path))
    text_sink(counts.select(format_counts("word", "count", ": ").alias("value")), output_dir)
    return counts


def word_count_normalized_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Read text files, count normalised words and write ``word --> count`` lines."""
    counts = word_count_normalized(text_scan(spark, input_path))
    text_sink(counts.select(format_counts("word", "count", " --> ").alias("value")), output_dir)
    return counts


def word_count_stream_job(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                          table_name: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> None:
    """Keep normalised word counts updated while text lines arrive.

    Every micro-batch appends its own partial counts to the counts table;
    readers add them up (:func:`read_word_counts`).  The result is the same
    however the input is divided into batches, and the stream keeps no
    per-word state.
    """
    from pyspark.sql import types as T

    from plover.sources.messages import named_table_stream, table_stream
    from plover.streaming.runner import batch_partition_writer, drain, start_foreach_batch

    schema = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])
    stream = (named_table_stream(spark, source_dir, table_name, schema, max_files_per_trigger) if table_name
              else table_stream(spark, source_dir, schema, None, max_files_per_trigger))
    write = batch_partition_writer(table_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write(word_count_normalized(batch), batch_id)

    drain(start_foreach_batch(stream, sink, checkpoint, available_now=available_now))


def read_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    from plover.streaming.runner import read_batches
    partial = read_batches(spark, table_dir, "word string, count bigint")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised word counts maintained by the stream over ``text_lines``."""
    from plover.session import new_run_dir
    run = new_run_dir(spark, "word_count_stream")
    word_count_stream_job(spark, tables_dir, f"{run}/counts", f"{run}/checkpoint",
                          table_name="text_lines")
    return read_word_counts(spark, f"{run}/counts")


# Equivalent SQL (DuckDB) over the ``text_lines`` table: letter-run word counts.
LETTER_WORD_COUNTS_SQL = r"""
WITH l AS (SELECT value, regexp_replace(value, '[^\p{L}]+$', '') AS s FROM text_lines),
t AS (SELECT unnest(string_split_regex(s, '[^\p{L}]+')) AS word FROM l WHERE s <> ''
      UNION ALL SELECT '' AS word FROM l WHERE value = '')
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word
"""

# Equivalent SQL (DuckDB): the normalised word occurrences of ``text_lines``, with language.
_NORMALIZED_WORDS_SQL = r"""
WITH l AS (SELECT CASE WHEN regexp_matches(value, '^[a-z]{2}\t') THEN substr(value, 1, 2) END AS language,
                  CASE WHEN regexp_matches(value, '^[a-z]{2}\t') THEN substr(value, 4) ELSE value END AS line
           FROM text_lines),
s AS (SELECT language, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM l),
t AS (SELECT language, unnest(string_split_regex(s, '[ \t\n\x0B\f\r]')) AS tok FROM s WHERE s <> ''
      UNION ALL SELECT language, '' AS tok FROM s WHERE line = ''),
w AS (SELECT language, translate(lower(tok), '(),."'':;-?!', '') AS word FROM t)
SELECT language, word FROM w
WHERE word NOT IN ('am', 'are', 'is', 'i', 'you', 'me', 'he', 'she', 'they', 'them', 'was', 'were',
                   'from', 'in', 'of', 'to', 'be', 'him', 'her', 'us', 'and', 'or')
"""

# Equivalent SQL (DuckDB): normalised word counts of whole lines (no language split).
NORMALIZED_WORD_COUNTS_SQL = _NORMALIZED_WORDS_SQL.replace(
    "CASE WHEN regexp_matches(value, '^[a-z]{2}\\t') THEN substr(value, 4) ELSE value END AS line",
    "value AS line").join(["WITH x AS (", ") SELECT word, count(*)::BIGINT AS count FROM x GROUP BY word"])

# Equivalent SQL (DuckDB): normalised word counts per language tag.
LANGUAGE_WORD_COUNTS_SQL = ("WITH x AS (" + _NORMALIZED_WORDS_SQL
                            + ") SELECT language, word, count(*)::BIGINT AS count FROM x GROUP BY language, word")

# Equivalent SQL (DuckDB): the 100 most frequent normalised words.
TOP_WORDS_SQL = ("WITH c AS (" + NORMALIZED_WORD_COUNTS_SQL + ") SELECT (row_number() OVER "
                 "(ORDER BY count DESC, word))::INTEGER AS rank, word, count FROM c ORDER BY rank LIMIT 100")

# Equivalent SQL (DuckDB): words making up at least 0.1% of all tokens, exact counts.
HEAVY_HITTER_WORDS_SQL = ("WITH c AS (" + NORMALIZED_WORD_COUNTS_SQL + ") SELECT word, count::DOUBLE AS count "
                          "FROM c WHERE count >= 0.001 * (SELECT sum(count) FROM c)")
