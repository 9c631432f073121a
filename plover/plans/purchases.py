"""Purchases: CSV rows to JSON messages to a typed table, and the purchase reports.

Every CSV value is a string.  The load publishes each row as a JSON message of
its fields, parses the messages back against the declared schema and converts
``amount`` (plain decimal, empty = NULL) and ``date`` (``YYYY-MM-DD``, empty =
NULL); a row whose amount or date cannot be read goes to the dead-letter table
with the failing fields.  Loaded plus failed rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.values import amount_ok, amount_value, date_ok, date_value
from plover.operators.counting import global_row_number
from plover.session import new_run_dir
from plover.sources.files import csv_scan, read_table
from plover.sources.messages import message_stream, named_table_stream, table_stream
from plover.streaming.runner import batch_partition_writer, drain, read_batches, start_foreach_batch

PURCHASE_FIELDS = ["id", "product", "amount", "country", "date"]

# Schema of a purchase message as published: every field a string.
PURCHASE_MESSAGE_SCHEMA = "id string, product string, amount string, country string, date string"

# Declared schema of the purchases table.
PURCHASES_SCHEMA = "id string, product string, amount double, country string, date date"

DEFAULT_COUNTRY = "Germany"
DEFAULT_AFTER = "2019-10-15"


def purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_rows")


def row_to_json(rows: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row: the columns in order, every value as a string, NULL as null."""
    columns = columns or rows.columns
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]),
                     {"ignoreNullFields": "false"})


def purchases_to_message_rows(rows: DataFrame) -> DataFrame:
    """``(id, payload)``: each purchase row as one JSON message."""
    return rows.select("id", row_to_json(rows, PURCHASE_FIELDS).alias("payload"))


def purchases_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase row, repeats included, as a JSON message of its fields."""
    return purchases_to_message_rows(purchase_rows(spark, tables_dir))


def publish_messages(messages: DataFrame, topic_dir: str) -> None:
    """Append ``(id, payload string)`` rows to a topic folder in the message schema."""
    out = messages.select(F.col("id").alias("message_id"), F.encode("payload", "UTF-8").alias("payload"),
                          F.create_map().cast("map<string,string>").alias("attributes"),
                          F.current_timestamp().alias("publish_time"))
    out.write.mode("append").parquet(topic_dir)


def typed_purchases(fields: DataFrame) -> DataFrame:
    """Convert all-string purchase fields: adds ``reason`` (NULL when the row loads)."""
    amount_bad = ~amount_ok("amount")
    date_bad = ~date_ok("date")
    reason = (F.when(amount_bad & date_bad, F.lit("amount,date"))
              .when(amount_bad, F.lit("amount")).when(date_bad, F.lit("date")))
    return fields.select("*", amount_value("amount").alias("_amount"), date_value("date").alias("_date"),
                         reason.alias("reason"))


def messages_to_purchases(messages: DataFrame) -> DataFrame:
    """Parse purchase messages (``payload`` JSON text) into typed rows with ``reason``."""
    fields = messages.select(F.col("payload").alias("original"),
                             F.from_json("payload", PURCHASE_MESSAGE_SCHEMA).alias("m")).select("original", "m.*")
    return typed_purchases(fields)


def loaded(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).select(
        "id", "product", F.col("_amount").alias("amount"), "country", F.col("_date").alias("date"))


def load_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed purchases table the load produces from ``purchase_rows``.

    Reports type the rows directly: the messages between them and the table carry the
    same strings, and without them filters on products and countries reach the scan.
    """
    return loaded(typed_purchases(purchase_rows(spark, tables_dir)))


def purchases_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded purchases, by way of messages: one row per input row whose amount and date are readable."""
    return loaded(messages_to_purchases(purchases_to_messages(spark, tables_dir)))


def purchase_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the load rejects, with the stored amount and date and the failing fields."""
    typed = typed_purchases(purchase_rows(spark, tables_dir))
    return typed.where(F.col("reason").isNotNull()).select("id", "amount", "date", "reason")


def purchases_ingest_job(spark: SparkSession, csv_path: str, topic_dir: str, table_dir: str,
                         dead_letter_dir: str, checkpoint: str) -> None:
    """The whole load from a CSV file: publish its rows as messages, then load what is new in the topic.

    The table and the dead-letter table are created on the first load and
    appended to afterwards; ``checkpoint`` remembers which messages were loaded.  A dead
    letter keeps the original message and the reason.
    """
    rows = csv_scan(spark, csv_path).select(*PURCHASE_FIELDS)
    publish_messages(purchases_to_message_rows(rows), topic_dir)
    write_purchases, write_failed = batch_partition_writer(table_dir), batch_partition_writer(dead_letter_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = messages_to_purchases(batch.select(F.col("payload").cast("string").alias("payload"))).persist()
        write_purchases(loaded(typed), batch_id)
        write_failed(typed.where(F.col("reason").isNotNull()).select("original", "reason"), batch_id)
        typed.unpersist()

    drain(start_foreach_batch(message_stream(spark, topic_dir), sink, checkpoint))


def count_per_country(purchases: DataFrame) -> DataFrame:
    """Purchases per country as stored; ``count(country)`` makes the NULL group 0."""
    return purchases.groupBy("country").agg(F.count("country").alias("purchases"))


def purchases_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of loaded purchases per country."""
    return count_per_country(load_purchases(spark, tables_dir))


def purchases_filter(purchases: DataFrame, country: str = DEFAULT_COUNTRY,
                     after: str = DEFAULT_AFTER) -> DataFrame:
    """Purchases in ``country`` (exact) strictly after the date ``after``."""
    return purchases.where((F.col("country") == country) & (F.col("date") > F.lit(after).cast("date")))


def top_purchases(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY,
                  after: str = DEFAULT_AFTER) -> DataFrame:
    """Products and amounts of the filter, most expensive first, numbered 1, 2, 3, ...

    The numbering is distributed (range partitions and per-partition offsets),
    so a country holding a large share of all rows does not pass through one task.
    """
    rows = purchases_filter(load_purchases(spark, tables_dir), country, after).select("product", "amount")
    order = [F.col("amount").desc_nulls_last(), F.col("product").asc()]
    numbered = global_row_number(rows, order, "position")
    return numbered.select(F.col("position").cast("int"), "product", "amount")


def most_expensive_purchase(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY,
                            after: str = DEFAULT_AFTER) -> DataFrame:
    """The single most expensive product of the filter; ties to the smaller product."""
    rows = purchases_filter(load_purchases(spark, tables_dir), country, after).where(F.col("amount").isNotNull())
    return rows.orderBy(F.col("amount").desc(), F.col("product").asc()).limit(1).select("product", "amount")


def purchases_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and summed amounts per country and day (NULL dates left out)."""
    rows = load_purchases(spark, tables_dir).where(F.col("date").isNotNull())
    return rows.groupBy("country", "date").agg(F.count(F.lit(1)).alias("purchases"),
                                               F.sum("amount").alias("total"))


def purchase_amount_quantiles_approx(spark: SparkSession, tables_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of amounts per country.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most ``n / accuracy``.
    """
    rows = load_purchases(spark, tables_dir).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (rows.groupBy("country").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
            .select("country", "purchases", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def table_preview(spark: SparkSession, tables_dir: str, n: int = 1000,
                  order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` loaded purchases.

    Without ``order_by`` any rows are returned and the limit stops the scan
    early; with it, the first ``n`` rows in that order (a per-partition top-n).
    """
    rows = load_purchases(spark, tables_dir)
    return (rows.orderBy(*order_by) if order_by else rows).limit(n)


def purchases_by_country_job(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                             table_name: str | None = None, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> None:
    """Stream purchase rows and keep per-country counts current.

    ``table_name`` picks one table of a shared table folder; without it every
    Parquet file of ``source_dir`` is a purchase file.

    Each micro-batch appends its partial counts; readers add them up
    (:func:`read_country_counts`), so the result does not depend on how the
    input is split into batches and no aggregation state is held in the stream.
    """
    schema = _purchase_row_schema()
    stream = (named_table_stream(spark, source_dir, table_name, schema, max_files_per_trigger) if table_name
              else table_stream(spark, source_dir, schema, None, max_files_per_trigger))
    write = batch_partition_writer(table_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write(count_per_country(loaded(typed_purchases(batch))), batch_id)

    drain(start_foreach_batch(stream, sink, checkpoint, available_now=available_now))


def _purchase_row_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField(c, T.StringType()) for c in PURCHASE_FIELDS])


def read_country_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    partial = read_batches(spark, table_dir, "country string, purchases bigint")
    return partial.groupBy("country").agg(F.sum("purchases").alias("purchases"))


def purchases_by_country_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country purchase counts maintained by a stream over ``purchase_rows``."""
    run = new_run_dir(spark, "purchases_by_country")
    purchases_by_country_job(spark, tables_dir, f"{run}/counts", f"{run}/checkpoint",
                             table_name="purchase_rows")
    return read_country_counts(spark, f"{run}/counts")


# Equivalent SQL (DuckDB) over ``purchase_rows``: each row with its typed amount and date and failing fields.
_TYPED_PURCHASES_SQL = r"""
WITH r AS (SELECT id, product, country, amount AS amount_raw, date AS date_raw,
                  trim(amount, ' ') AS a, trim(date, ' ') AS d FROM purchase_rows),
t AS (SELECT *,
        CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(a AS DOUBLE) END AS amount,
        CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE) END AS date
      FROM r),
v AS (SELECT *, (a = '' OR amount IS NOT NULL) AS a_ok, (d = '' OR date IS NOT NULL) AS d_ok FROM t)
"""

# Equivalent SQL (DuckDB): the loaded purchases.
LOADED_PURCHASES_SQL = (_TYPED_PURCHASES_SQL
                        + "SELECT id, product, amount, country, date FROM v WHERE a_ok AND d_ok")

# Equivalent SQL (DuckDB): rows the load rejects, with the failing fields.
PURCHASE_DEAD_LETTERS_SQL = (_TYPED_PURCHASES_SQL + """
SELECT id, amount_raw AS amount, date_raw AS date,
       CASE WHEN NOT a_ok AND NOT d_ok THEN 'amount,date' WHEN NOT a_ok THEN 'amount' ELSE 'date' END AS reason
FROM v WHERE NOT (a_ok AND d_ok)""")

_LOADED = "WITH p AS (" + LOADED_PURCHASES_SQL + ") "

# Equivalent SQL (DuckDB): purchases per country, NULL country reporting 0.
PURCHASES_BY_COUNTRY_SQL = _LOADED + "SELECT country, count(country)::BIGINT AS purchases FROM p GROUP BY country"

# Equivalent SQL (DuckDB): Germany after 2019-10-15, most expensive first, numbered.
TOP_PURCHASES_SQL = _LOADED + """SELECT (row_number() OVER (ORDER BY amount DESC NULLS LAST, product))::INTEGER
    AS position, product, amount FROM p WHERE country = 'Germany' AND date > DATE '2019-10-15'"""

# Equivalent SQL (DuckDB): the most expensive purchase of the same filter.
MOST_EXPENSIVE_PURCHASE_SQL = _LOADED + """SELECT product, amount FROM p WHERE country = 'Germany'
    AND date > DATE '2019-10-15' AND amount IS NOT NULL ORDER BY amount DESC, product LIMIT 1"""

# Equivalent SQL (DuckDB): purchases and totals per country and day.
PURCHASES_DAILY_TOTALS_SQL = _LOADED + """SELECT country, date, count(*)::BIGINT AS purchases,
    sum(amount) AS total FROM p WHERE date IS NOT NULL GROUP BY country, date"""
