"""Tracking events: ingest jobs, the failsafe load and event reports.

Tracking messages carry a JSON body ``{"eventType", "eventVersion", then
string attributes}``.  Brokers redeliver, so a message id may arrive more
than once; every report counts a message id once, at its first arrival.

The batch reports parse payloads before deduplicating: parsing is a
map-side projection, and the shuffle that deduplicates then moves a handful of
short strings per message instead of whole payloads.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from plover.functions.json import payload_text
from plover.functions.time import server_time, utc_date
from plover.operators.dedup import first_arrivals
from plover.operators.failsafe import (ERROR_DETAILS, EVENT_FIELDS, REQUIRED_FIELDS, dead_letter_split, error_kind_of,
                                       error_message, failsafe_apply_column, failsafe_apply_python, parse_json_fields)
from plover.operators.merge import merge_batch, read_merged
from plover.operators.sketches import approx_distinct
from plover.session import configure_json, new_run_dir
from plover.sources.files import read_table
from plover.sources.messages import MESSAGE_SCHEMA, message_stream_attrs, named_table_stream, table_stream
from plover.streaming.runner import (batch_partition_writer, drain, read_batches,
                                     start_foreach_batch)

TRACKING_TABLE = "tracking_messages"

# Schema of a delivered tracking message: the message plus the time it reached the job.
TRACKING_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("arrival_time", T.TimestampType())])

# Declared schema of the raw events table: four strings.
RAW_EVENTS_SCHEMA = "eventType string, eventVersion string, serverTime string, message string"

# Declared schema of the typed events table of the failsafe load; the original bytes are kept for audit.
TYPED_EVENTS_SCHEMA = ("message_id string, eventType string, eventVersion string, "
                       "userID string, deviceType string, original binary")

DEAD_LETTER_SCHEMA = ("message_id string, original binary, error_kind string, error_type string, "
                      "error_message string, stacktrace string")

# When one of the replayed subscriptions stops for a while.
SUBSCRIPTION_STOP = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)

# Arrival-delay buckets of the lateness histogram: name and inclusive lower bound in seconds.
DELAY_BUCKETS = [("lt_1s", None), ("1s_1m", 1), ("1m_10m", 60), ("10m_1h", 600),
                 ("1h_1d", 3600), ("1d_2d", 86400), ("ge_2d", 172800)]


def tracking_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRACKING_TABLE)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Distinct message ids with parsed fields, ``error_kind`` and first arrival.

    Columns: message_id, publish_time, arrival_time, eventType, eventVersion,
    userID, deviceType, has_user, error_kind.
    """
    parsed = parse_json_fields(messages.select("message_id", "payload", "publish_time", "arrival_time"))
    keys = ["message_id", "publish_time", *EVENT_FIELDS]
    first = parsed.groupBy(*keys).agg(F.min("arrival_time").alias("arrival_time"),
                                      F.max("error_code").alias("error_code"),
                                      F.max(F.col("userID").isNotNull()).alias("has_user"))
    return first.withColumn("error_kind", error_kind_of("error_code")).drop("error_code")


def loaded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events the failsafe load accepts, one row per message id."""
    configure_json(spark)
    parsed = parsed_messages(tracking_messages(spark, tables_dir))
    return parsed.where(F.col("error_kind").isNull()).drop("error_kind", "has_user")


def player_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded events that name a user.

    ``has_user`` is an aggregate, so the filter stays above the deduplication.  One on
    ``userID`` itself would move below it and parse every payload several times.
    """
    configure_json(spark)
    parsed = parsed_messages(tracking_messages(spark, tables_dir))
    return parsed.where(F.col("error_kind").isNull() & F.col("has_user")).drop("error_kind", "has_user")


# --------------------------------------------------------------------------- batch reports

def dead_letter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct failed message ids per kind of failure."""
    configure_json(spark)
    parsed = parse_json_fields(tracking_messages(spark, tables_dir).select("message_id", "payload"))
    per_message = parsed.groupBy("message_id").agg(F.max("error_code").alias("error_code"))
    failed = per_message.where(F.col("error_code") > 0)
    return (failed.groupBy(error_kind_of("error_code").alias("error_kind"))
            .agg(F.count(F.lit(1)).alias("messages")))


def events_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user id with first and last publish time.

    One user may hold a large share of all events; the aggregation combines
    partial results inside every task before the shuffle, so that user's rows
    never meet in one place.
    """
    events = loaded_events(spark, tables_dir)
    return events.groupBy("userID").agg(F.count(F.lit(1)).alias("events"),
                                        F.min("publish_time").alias("first_seen"),
                                        F.max("publish_time").alias("last_seen"))


def active_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and events per UTC day and device type (exact)."""
    events = loaded_events(spark, tables_dir).withColumn("day", utc_date("publish_time"))
    return events.groupBy("day", "deviceType").agg(F.count_distinct("userID").alias("users"),
                                                  F.count(F.lit(1)).alias("events"))


def active_users_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day and device type, with exact event counts."""
    events = (loaded_events(spark, tables_dir)
              .select(utc_date("publish_time").alias("day"), "deviceType", "userID"))
    counted = approx_distinct(events, ["day", "deviceType"], "userID", "users",
                              extra=[F.count(F.lit(1)).alias("events")])
    return counted.select("day", "deviceType", "users", "events")


def event_type_mix_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each event type within each device type's events."""
    counts = (loaded_events(spark, tables_dir).groupBy("deviceType", "eventType")
              .agg(F.count(F.lit(1)).alias("events")))
    per_device = Window.partitionBy("deviceType")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(per_device))


def delay_bucket(delay_us: Column) -> Column:
    """Name of the arrival-delay bucket of a delay in microseconds."""
    expr = F.lit(DELAY_BUCKETS[0][0])
    for name, lower in DELAY_BUCKETS[1:]:
        expr = F.when(delay_us >= F.lit(lower * 1_000_000), F.lit(name)).otherwise(expr)
    return expr


def arrival_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per UTC publish day and arrival-delay bucket, parsed or not."""
    messages = tracking_messages(spark, tables_dir).select("message_id", "publish_time", "arrival_time")
    first = first_arrivals(messages, same=["publish_time"])
    delay = F.unix_micros("arrival_time") - F.unix_micros("publish_time")
    bucketed = first.select(utc_date("publish_time").alias("day"), delay_bucket(delay).alias("bucket"))
    return bucketed.groupBy("day", "bucket").agg(F.count(F.lit(1)).alias("messages"))


def event_to_json(event_type: Column, event_version: Column, attributes: Column) -> Column:
    """A flat JSON object: eventType, eventVersion, then each attribute.

    Attributes named like the two fixed keys are left out so that the fixed
    keys appear once and first.
    """
    attrs = F.map_filter(attributes, lambda k, v: ~k.isin("eventType", "eventVersion"))
    fixed = F.create_map(F.lit("eventType"), event_type, F.lit("eventVersion"), event_version)
    return F.to_json(F.map_concat(fixed, attrs))


def event_to_json_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded event rewritten in the producer's flat JSON layout."""
    events = loaded_events(spark, tables_dir)
    doc = F.struct(*[F.col(f) for f in EVENT_FIELDS])
    return events.select("message_id", F.to_json(doc).alias("json"))


def user_number(user_id: Column) -> Column:
    """The caller's function of the failsafe example: userID as a 64-bit integer.

    NULL (a failure) unless the text is only ASCII digits and fits in 64 bits.
    """
    return F.when(user_id.rlike(r"^[0-9]+\z"), user_id.try_cast("bigint"))


def failsafe_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failsafe load with a column function turning userID into an integer.

    Rows that failed to load are not passed to the function; a function
    failure is recorded as ``error_kind = 'user_function'`` on its row only.
    """
    good, failed = _loaded_with(spark, tables_dir, user_number(F.col("userID")), "user_number", "bigint")
    return good.select("message_id", "user_number", F.lit(None).cast("string").alias("error_kind")).unionByName(
        failed.select("message_id", F.lit(None).cast("bigint").alias("user_number"), "error_kind"))


def version_number(event: dict) -> int:
    """The number in an event version such as ``V12``; events without a device type are an error."""
    if event["deviceType"] is None:
        raise LookupError("no deviceType")
    if not re.fullmatch("V[0-9]{1,9}", event["eventVersion"]):
        raise ValueError(f"bad eventVersion: {event['eventVersion']}")
    return int(event["eventVersion"][1:])


def failsafe_python_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failsafe load with a Python function, each exception kept with its traceback on its own row."""
    good, failed = _loaded_with(spark, tables_dir, version_number, "version_number", "int")
    raised = F.col("error_type").isNotNull()
    nothing = F.lit(None).cast("string")
    return good.select("message_id", "version_number", *[nothing.alias(c) for c in ("error_kind", *ERROR_DETAILS)]).unionByName(
        failed.select("message_id", F.lit(None).cast("int").alias("version_number"), "error_kind",
                      *[F.when(raised, F.col(c)).alias(c) for c in ERROR_DETAILS]))


def _loaded_with(spark: SparkSession, tables_dir: str, function, name: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Run the failsafe load with ``function``; returns its events table and its dead letters."""
    run = new_run_dir(spark, "failsafe")
    failsafe_ingest_job(spark, tables_dir, f"{run}/events", f"{run}/dead_letters", f"{run}/checkpoint",
                        function=function, result=(name, kind), table_name=TRACKING_TABLE)
    return (read_batches(spark, f"{run}/events", f"{TYPED_EVENTS_SCHEMA}, {name} {kind}"),
            read_batches(spark, f"{run}/dead_letters", DEAD_LETTER_SCHEMA))


# --------------------------------------------------------------------------- stream jobs

def tracking_stream(spark: SparkSession, topic_dir: str, table_name: str | None = None) -> DataFrame:
    """Tracking messages as a stream, redelivered copies dropped.

    The stream remembers every message id, however late its copies come.  There is
    no watermark, as that would also drop messages that are delivered late.
    """
    stream = (named_table_stream(spark, topic_dir, table_name, TRACKING_SCHEMA) if table_name
              else table_stream(spark, topic_dir, TRACKING_SCHEMA))
    return stream.dropDuplicates(["message_id"])


def raw_event_rows(messages: DataFrame) -> DataFrame:
    """Parse messages into the raw events layout plus routing columns."""
    parsed = parse_json_fields(messages)
    return parsed.select("message_id", "payload", "eventType", "eventVersion",
                         server_time().alias("serverTime"), "message", "error_kind")


def dead_letters(failed: DataFrame) -> DataFrame:
    """Failed rows in the dead-letter layout; only exceptions of Python functions have a type and a trace."""
    details = {c: F.col(c) if c in failed.columns else F.lit(None).cast("string") for c in ERROR_DETAILS}
    details["error_message"] = F.coalesce(details["error_message"], error_message("error_kind"))
    return failed.select("message_id", F.col("payload").alias("original"), "error_kind",
                         *[c.alias(name) for name, c in details.items()])


def raw_event_ingest_job(spark: SparkSession, topic_dir: str, table_dir: str, dead_letter_dir: str,
                         checkpoint: str, table_name: str | None = None,
                         available_now: bool = True) -> None:
    """Stream tracking messages into the raw events table, failures to dead letters.

    The events table holds four strings (type, version, server time, message)
    and is created on the first batch, then appended to.
    """
    configure_json(spark)
    rows = raw_event_rows(tracking_stream(spark, topic_dir, table_name))
    write_events = batch_partition_writer(table_dir)
    write_failed = batch_partition_writer(dead_letter_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, failed = dead_letter_split(batch)
        write_events(good.select("eventType", "eventVersion", "serverTime", "message"), batch_id)
        write_failed(dead_letters(failed), batch_id)
        batch.unpersist()

    drain(start_foreach_batch(rows, sink, checkpoint, available_now=available_now))


def raw_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the raw-event job (events table and archive branches) and return the events table."""
    from plover.plans.archive import raw_event_pipeline_job
    run = new_run_dir(spark, "raw_event_ingest")
    raw_event_pipeline_job(spark, tables_dir, run, table_name=TRACKING_TABLE)
    return read_batches(spark, f"{run}/events", RAW_EVENTS_SCHEMA)


def failsafe_ingest_job(spark: SparkSession, topic_dir: str, table_dir: str, dead_letter_dir: str, checkpoint: str,
                        fields: list[str] = EVENT_FIELDS, required: list[str] = REQUIRED_FIELDS,
                        function: Column | Callable[[dict], object] | None = None,
                        result: tuple[str, str] = ("result", "string"), table_name: str | None = None,
                        available_now: bool = True) -> None:
    """Stream messages into a table of their top-level JSON ``fields``, with a dead-letter table.

    ``function`` is a column expression over the fields, NULL meaning failure, or a Python
    function of a dict of them, which fails by raising.  Its values are stored in the column
    ``result``, a name and a type; a failure is recorded as ``user_function``.  Good rows are
    appended to ``table_dir``; failed rows with their original bytes, error message and, for
    Python functions, traceback to ``dead_letter_dir``.
    """
    configure_json(spark)
    parsed = parse_json_fields(tracking_stream(spark, topic_dir, table_name), fields=fields, required=required)
    columns = ["message_id", *fields, F.col("payload").alias("original")]
    if function is not None:
        name, kind = result
        parsed = (failsafe_apply_column(parsed, function.cast(kind), name) if isinstance(function, Column)
                  else failsafe_apply_python(parsed, function, fields, name, kind))
        columns.append(name)
    write_events = batch_partition_writer(table_dir)
    write_failed = batch_partition_writer(dead_letter_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, failed = dead_letter_split(batch)
        write_events(good.select(*columns), batch_id)
        write_failed(dead_letters(failed), batch_id)
        batch.unpersist()

    drain(start_foreach_batch(parsed, sink, checkpoint, available_now=available_now))


def failsafe_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the failsafe load and return good and failed rows side by side."""
    run = new_run_dir(spark, "failsafe_ingest")
    failsafe_ingest_job(spark, tables_dir, f"{run}/events", f"{run}/dead_letters",
                        f"{run}/checkpoint", table_name=TRACKING_TABLE)
    good = read_batches(spark, f"{run}/events", TYPED_EVENTS_SCHEMA)
    failed = read_batches(spark, f"{run}/dead_letters", DEAD_LETTER_SCHEMA)
    good = good.select("message_id", *EVENT_FIELDS, F.lit(None).cast("string").alias("error_kind"), "original")
    failed = failed.select("message_id", *[F.lit(None).cast("string").alias(f) for f in EVENT_FIELDS],
                           "error_kind", "original")
    return good.unionByName(failed)


# A known fault of the event producer: the quotation mark that ends the value of eventVersion is missing.
UNCLOSED_VERSION = r'^(\{"eventType":"[^",{}\\]*","eventVersion":"[^",{}\\]*)(?=,"|\}\z)'

# The batch of the events table that holds recovered dead letters.
RECOVERED_BATCH = -1


def recovered_letters(letters: DataFrame) -> DataFrame:
    """Dead letters parsed again after closing an unclosed eventVersion; ``first_error`` is their earlier ``error_kind``."""
    text = F.regexp_replace(payload_text("original"), UNCLOSED_VERSION, '$1"')
    again = letters.select("message_id", "original", F.col("error_kind").alias("first_error"), F.encode(text, "UTF-8").alias("payload"))
    return parse_json_fields(again)


def dead_letter_replay_job(spark: SparkSession, dead_letter_dir: str, table_dir: str) -> None:
    """Load the dead letters that can be repaired into the events table.

    They form one batch of that table, which each replay replaces, so no event is added
    twice.  Dead letters stay where they are, with their original payload.
    """
    configure_json(spark)
    good, _ = dead_letter_split(recovered_letters(read_batches(spark, dead_letter_dir, DEAD_LETTER_SCHEMA)))
    batch_partition_writer(table_dir)(good.select("message_id", *EVENT_FIELDS, "original"), RECOVERED_BATCH)


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the failsafe load, replay its dead letters and tell what became of each."""
    run = new_run_dir(spark, "dead_letter_replay")
    failsafe_ingest_job(spark, tables_dir, f"{run}/events", f"{run}/dead_letters", f"{run}/checkpoint", table_name=TRACKING_TABLE)
    dead_letter_replay_job(spark, f"{run}/dead_letters", f"{run}/events")
    letters = recovered_letters(read_batches(spark, f"{run}/dead_letters", DEAD_LETTER_SCHEMA))
    return letters.select("message_id", "first_error", "error_kind", *EVENT_FIELDS)


SUBSCRIBED_SCHEMA = "message_id string, run int, payload binary, origin string, arrival_time timestamp"


def earliest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per message id, with all values of its earliest arrival."""
    rest = [c for c in rows.columns if c != "message_id"]
    first = rows.groupBy("message_id").agg(F.min_by(F.struct(*rest), "arrival_time").alias("_first"))
    return first.select("message_id", "_first.*")


def subscription_ingest_job(spark: SparkSession, topic_dir: str, table_dir: str, places_dir: str,
                            subscription: str = "topic", run: int = 1) -> None:
    """Load what the topic holds and ``subscription`` has not read yet, payload and origin attribute.

    Each subscription has its own place in the topic, kept under its name in
    ``places_dir``, and its own folder in the table.  ``run`` is stored with the rows.
    """
    stream = message_stream_attrs(spark, topic_dir, extra_fields=TRACKING_SCHEMA.fields[-1:])
    rows = stream.select("message_id", F.lit(run).alias("run"), "payload",
                         F.try_element_at("attributes", F.lit("origin")).alias("origin"), "arrival_time")
    table = f"{table_dir}/{subscription}"
    drain(start_foreach_batch(rows, lambda batch, n: merge_batch(table, batch, earliest_deliveries, n, "message_id"),
                              f"{places_dir}/{subscription}"))


def subscription_ingest(spark: SparkSession, tables_dir: str, stop: dt.datetime = SUBSCRIPTION_STOP) -> DataFrame:
    """Deliver the recorded messages to two subscriptions, of which ``audit`` stops at ``stop`` and resumes."""
    run = new_run_dir(spark, "subscriptions")
    topic, stored = f"{run}/topic", (f"{run}/messages", f"{run}/places")
    messages = tracking_messages(spark, tables_dir)
    messages.where(F.col("arrival_time") < F.lit(stop)).write.parquet(topic)
    subscription_ingest_job(spark, topic, *stored, "audit", run=1)
    messages.where(F.col("arrival_time") >= F.lit(stop)).write.mode("append").parquet(topic)
    subscription_ingest_job(spark, topic, *stored, "audit", run=2)
    subscription_ingest_job(spark, topic, *stored, "events", run=1)
    events, audit = (read_merged(spark, f"{stored[0]}/{name}", earliest_deliveries, SUBSCRIBED_SCHEMA, "message_id")
                     .select(F.lit(name).alias("subscription"), "message_id", "run", "payload", "origin")
                     for name in ("events", "audit"))
    return events.unionByName(audit)


DISTINCT_MESSAGES_SCHEMA = "message_id string, payload binary, publish_time timestamp, arrival_time timestamp"


def earliest_copies(rows: DataFrame) -> DataFrame:
    """One row per message id with its earliest arrival (copies share payload and publish time)."""
    return first_arrivals(rows.select("message_id", "payload", "publish_time", "arrival_time"))


def message_dedup_job(spark: SparkSession, topic_dir: str, table_dir: str, checkpoint: str,
                      table_name: str | None = None, available_now: bool = True) -> None:
    """Stream messages into a table holding each message id once, from its first arrival.

    Each micro-batch is merged into the table by message id, keeping the earliest
    arrival.  A replayed batch changes nothing, and a redelivery arriving any time
    later -- or a copy that the source delivers out of arrival order -- can never
    add a second row or displace the first arrival.
    """
    stream = (named_table_stream(spark, topic_dir, table_name, TRACKING_SCHEMA) if table_name
              else table_stream(spark, topic_dir, TRACKING_SCHEMA))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table_dir, batch, earliest_copies, batch_id, "message_id")

    drain(start_foreach_batch(stream, sink, checkpoint, available_now=available_now))


def message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracking message once, from its first arrival."""
    run = new_run_dir(spark, "message_dedup")
    message_dedup_job(spark, tables_dir, f"{run}/messages", f"{run}/checkpoint", table_name=TRACKING_TABLE)
    return read_merged(spark, f"{run}/messages", earliest_copies, DISTINCT_MESSAGES_SCHEMA, "message_id")


def event_counts_job(spark: SparkSession, topic_dir: str, table_dir: str, checkpoint: str,
                     size: str = "5 minutes", table_name: str | None = None,
                     available_now: bool = True) -> None:
    """Stream per-window, per-type counts of loaded events, however late they arrive.

    Each micro-batch appends its own partial counts; readers sum them
    (:func:`read_event_counts`).  Late events simply add to an old window, so
    no window state has to be held open in the stream.
    """
    configure_json(spark)
    parsed = parse_json_fields(tracking_stream(spark, topic_dir, table_name))
    write = batch_partition_writer(table_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col("error_kind").isNull())
        counts = (events.groupBy(F.window("publish_time", size).alias("w"), "eventType")
                  .agg(F.count(F.lit(1)).alias("events")))
        write(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "eventType", "events"), batch_id)

    drain(start_foreach_batch(parsed, sink, checkpoint, available_now=available_now))


def read_event_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    partial = read_batches(spark, table_dir, "window_start timestamp, window_end timestamp, "
                                            "eventType string, events bigint")
    return (partial.groupBy("window_start", "window_end", "eventType")
            .agg(F.sum("events").alias("events")))


def event_counts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded events per 5-minute publish-time window and event type, from the stream."""
    run = new_run_dir(spark, "event_counts")
    event_counts_job(spark, tables_dir, f"{run}/counts", f"{run}/checkpoint",
                     table_name=TRACKING_TABLE)
    return read_event_counts(spark, f"{run}/counts")


# --------------------------------------------------------------------------- upsert

RAW_UPSERT_SCHEMA = ("message_id string, eventType string, eventVersion string, "
                     "message string, last_arrival timestamp")


def parsed_upsert_rows(messages: DataFrame) -> DataFrame:
    """One row per parsed message id of a batch, with its latest arrival."""
    parsed = parse_json_fields(messages.select("message_id", "payload", "arrival_time"))
    rows = (parsed.groupBy("message_id", "eventType", "eventVersion", "message")
            .agg(F.max("arrival_time").alias("last_arrival"), F.max("error_code").alias("_code")))
    return rows.where(F.col("_code") == 0).drop("_code")


def latest_events(rows: DataFrame) -> DataFrame:
    """One row per event; copies differ in their arrival only, of which the latest stays."""
    return (rows.groupBy("message_id", "eventType", "eventVersion", "message")
            .agg(F.max("last_arrival").alias("last_arrival")))


def merge_raw_events(table_dir: str, messages: DataFrame, batch_id: int) -> None:
    """Merge a batch of messages into the events table keyed by message_id.

    New ids are inserted; known ids keep their fields and take the later
    arrival.  Merging the same messages again changes nothing.
    """
    merge_batch(table_dir, messages, parsed_upsert_rows, batch_id, "message_id")


def read_raw_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_merged(spark, table_dir, latest_events, RAW_UPSERT_SCHEMA, "message_id")


def raw_events_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the tracking messages into an events table, merging each micro-batch."""
    configure_json(spark)
    run = new_run_dir(spark, "raw_events_upsert")
    stream = named_table_stream(spark, tables_dir, TRACKING_TABLE, TRACKING_SCHEMA)
    drain(start_foreach_batch(stream, lambda batch, n: merge_raw_events(f"{run}/events", batch, n), f"{run}/checkpoint"))
    return read_raw_events(spark, f"{run}/events")


# Equivalent SQL (DuckDB) over ``tracking_messages``: messages per UTC publish day and delay bucket.
ARRIVAL_DELAY_HISTOGRAM_SQL = """WITH m AS (SELECT message_id, min(publish_time) AS p, min(arrival_time) AS a
    FROM tracking_messages GROUP BY message_id),
d AS (SELECT CAST(make_timestamp(epoch_us(p) // 86400000000 * 86400000000) AS DATE) AS day,
             epoch_us(a) - epoch_us(p) AS us FROM m)
SELECT day, CASE WHEN us >= 172800000000 THEN 'ge_2d' WHEN us >= 86400000000 THEN '1d_2d'
    WHEN us >= 3600000000 THEN '1h_1d' WHEN us >= 600000000 THEN '10m_1h' WHEN us >= 60000000 THEN '1m_10m'
    WHEN us >= 1000000 THEN '1s_1m' ELSE 'lt_1s' END AS bucket, count(*)::BIGINT AS messages
FROM d GROUP BY ALL"""

# Equivalent SQL (DuckDB): each message once, from its earliest arrival.
MESSAGE_DEDUP_SQL = """SELECT message_id, payload, publish_time, arrival_time FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY arrival_time) AS r FROM tracking_messages)
WHERE r = 1"""
