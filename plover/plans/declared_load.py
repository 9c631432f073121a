"""Loading a topic of JSON messages into a catalog table that the caller declares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.operators.declared import load_declared
from plover.plans.purchases import publish_messages, purchase_rows
from plover.session import configure_json, new_run_dir
from plover.sinks.files import replace_batch
from plover.sources.messages import message_stream
from plover.streaming.runner import batch_partition_writer, drain, read_batches, start_foreach_batch

# Purchases with a nested item, as the shop's messages carry them.
PURCHASE_ITEMS_SCHEMA = "id bigint, date date, country string, item struct<product: string, amount: decimal(10,2)>"

DEAD_LETTERS_SCHEMA = "message_id string, original binary, misfits array<string>"


def declared_load_job(spark: SparkSession, topic_dir: str, table: str, schema: str, dead_letter_dir: str,
                      checkpoint: str, location: str | None = None, available_now: bool = True) -> None:
    """Stream the messages of a topic into the catalog table ``table`` with the columns of ``schema``.

    The table is created if missing, at ``location`` if one is given, and then appended to.
    Beside the declared columns it has ``_message_id`` and ``_batch_id``.  Messages with fields
    that do not fit go unchanged to ``dead_letter_dir``, with the names of these fields.
    After a stop, the batch that was under way replaces what it had written.
    """
    configure_json(spark)
    declared = T.StructType.fromDDL(schema)
    write_failed = batch_partition_writer(dead_letter_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = load_declared(batch, declared).persist()
        good = rows.where("loaded IS NOT NULL").select("loaded.*", F.col("message_id").alias("_message_id"))
        replace_batch(good, table, batch_id, location)
        write_failed(rows.where("loaded IS NULL").select("message_id", F.col("payload").alias("original"), "misfits"), batch_id)
        rows.unpersist()

    drain(start_foreach_batch(message_stream(spark, topic_dir), sink, checkpoint, available_now=available_now))


def purchase_items(rows: DataFrame) -> DataFrame:
    """``(id, payload)``: each purchase as a message with its product and amount in a nested item."""
    message = F.struct("id", "date", "country", F.struct("product", "amount").alias("item"))
    return rows.select("id", F.to_json(message, {"ignoreNullFields": "false"}).alias("payload"))


def declared_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases loaded into a table of whole numbers, dates, decimals and a nested item.

    Returns one row per message, with the names of the fields that did not fit.
    """
    run, table = new_run_dir(spark, "declared_load"), f"purchase_items_{uuid.uuid4().hex[:12]}"
    publish_messages(purchase_items(purchase_rows(spark, tables_dir)), f"{run}/topic")
    declared_load_job(spark, f"{run}/topic", table, PURCHASE_ITEMS_SCHEMA, f"{run}/dead_letters", f"{run}/checkpoint", f"{run}/table")
    loaded = spark.table(table).select(F.col("_message_id").alias("source_id"), "id", "date", "country", "item",
                                       F.array().cast("array<string>").alias("misfits"))
    failed = read_batches(spark, f"{run}/dead_letters", DEAD_LETTERS_SCHEMA).select(F.col("message_id").alias("source_id"), "misfits")
    return loaded.unionByName(failed, allowMissingColumns=True)


# Equivalent SQL (DuckDB) over ``purchase_rows``: each purchase in the declared types, or the names of what does not fit.
PURCHASE_ITEMS_SQL = r"""
WITH r AS (SELECT id AS source_id, country, product, trim(id, ' ') AS i, trim(date, ' ') AS d, trim(amount, ' ') AS a FROM purchase_rows),
t AS (SELECT *, CASE WHEN regexp_full_match(i, '[+-]?[0-9]+') THEN try_cast(i AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d AS DATE) END AS date,
        CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              AND try_cast(a AS DECIMAL(38, 15)) = try_cast(a AS DECIMAL(10, 2)) THEN try_cast(a AS DECIMAL(10, 2)) END AS amount FROM r),
m AS (SELECT *, list_filter([CASE WHEN i <> '' AND id IS NULL THEN 'id' END, CASE WHEN d <> '' AND date IS NULL THEN 'date' END,
                             CASE WHEN a <> '' AND amount IS NULL THEN 'item.amount' END], lambda x: x IS NOT NULL) AS misfits FROM t)
SELECT source_id, CASE WHEN len(misfits) = 0 THEN id END AS id, CASE WHEN len(misfits) = 0 THEN date END AS date,
       CASE WHEN len(misfits) = 0 THEN country END AS country,
       CASE WHEN len(misfits) = 0 THEN struct_pack(product := product, amount := amount) END AS item, misfits FROM m"""
