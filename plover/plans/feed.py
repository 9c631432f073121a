"""Social feed: watch-list flagging and domain row keys of post links.

A post's words are the maximal runs of Unicode letters and digits of its
lower-cased text; a post is flagged when a word equals a watch-list term.
The comparison is exact after lower-casing: ``'SCAM!!'`` and ``'#fake'``
match, ``'spammer'`` and full-width letters do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from plover.functions.keys import reverse_domain_key, url_host
from plover.session import new_run_dir
from plover.sources.files import read_stored, read_table
from plover.sources.messages import named_table_stream, table_stream
from plover.streaming.runner import batch_partition_writer, drain, start_foreach_batch

# The watch list of the flagging job.
WATCH_TERMS = ["scam", "spam", "fake", "hate"]

# A word: a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"

FEED_SCHEMA = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("author", T.StringType()),
                            T.StructField("created_at", T.TimestampType()), T.StructField("lang", T.StringType()),
                            T.StructField("text", T.StringType()), T.StructField("link", T.StringType())])


def post_words(text: Column | str) -> Column:
    """Words of a post; an empty array for NULL text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(F.lower(t), F.lit(WORD_PATTERN), F.lit(0)),
                      F.array().cast("array<string>"))


def matched_terms(words: Column, terms: list[str]) -> Column:
    """Distinct watch-list terms among ``words``, ascending."""
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w.isin(terms))))


def flag_posts_df(posts: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """Flagged posts with the terms they matched: (post_id, author, created_at, terms)."""
    terms = terms or WATCH_TERMS
    tagged = posts.select("post_id", "author", "created_at", matched_terms(post_words("text"), terms).alias("terms"))
    return tagged.where(F.size("terms") > 0)


def feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_posts")


def flag_posts_job(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                   terms: list[str] | None = None, table_name: str | None = None,
                   available_now: bool = True) -> None:
    """Stream posts and append the flagged ones to a Parquet table.

    The file sink records committed files in its own log under the table, so
    after a restart from the checkpoint no post is lost or written twice.
    """
    stream = (named_table_stream(spark, source_dir, table_name, FEED_SCHEMA) if table_name
              else table_stream(spark, source_dir, FEED_SCHEMA))
    query = (flag_posts_df(stream, terms).writeStream.format("parquet").outputMode("append")
             .option("path", table_dir).option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query
    drain(query.start())


def flag_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged feed posts, produced by the streaming job."""
    run = new_run_dir(spark, "flag_posts")
    flag_posts_job(spark, tables_dir, f"{run}/flagged", f"{run}/checkpoint", table_name="feed_posts")
    return spark.read.parquet(f"{run}/flagged")


# A watch list is stored as its changes: from ``changed_at`` on, ``entry`` is listed or not.
WATCH_LIST_SCHEMA = "entry string, listed boolean, changed_at timestamp"

MODERATED_SCHEMA = "post_id bigint, author string, created_at timestamp, entries array<string>, occurrences bigint"


def listed_periods(changes: DataFrame) -> DataFrame:
    """When each entry was on the watch list: its words, from ``listed_from`` to before ``listed_to`` (NULL: still on it)."""
    later = Window.partitionBy("entry").orderBy("changed_at", "listed")
    periods = changes.select("entry", "listed", F.col("changed_at").alias("listed_from"), F.lead("changed_at").over(later).alias("listed_to"))
    return periods.where("listed").select("entry", post_words("entry").alias("phrase"), "listed_from", "listed_to").where(F.size("phrase") > 0)


def moderated_posts(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """Posts in which entries occur that were on the watch list when the post was created.

    An entry occurs wherever its words follow one another.  The words at each place of a post
    are joined with the entries that begin with the first of them, so that the work does not
    grow with the length of the list.  Posts without text, words or time have no occurrences.
    """
    periods = listed_periods(changes)
    longest = periods.agg(F.max(F.size("phrase"))).first()[0] or 1
    post = ["_row", "post_id", "author", "created_at"]
    words = posts.withColumn("_row", F.monotonically_increasing_id()).select(*post, post_words("text").alias("words"))
    places = words.select(*post, F.explode(F.transform("words", lambda _, i: F.slice("words", i + 1, longest))).alias("here"))
    occurs = ((F.col("here")[0] == F.col("phrase")[0]) & (F.expr("slice(here, 1, size(phrase))") == F.col("phrase"))
              & (F.col("created_at") >= F.col("listed_from")) & (F.col("listed_to").isNull() | (F.col("created_at") < F.col("listed_to"))))
    found = places.join(periods, occurs).groupBy(*post).agg(F.array_sort(F.collect_set("entry")).alias("entries"), F.count(F.lit(1)).alias("occurrences"))
    return found.drop("_row")


def start_moderation(spark: SparkSession, source_dir: str, watch_list_dir: str, table_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start a stream that appends moderated posts to the table at ``table_dir``.

    The watch list is read anew for every batch, so changes apply while the stream runs.
    Each batch has a folder of its own, which a repeated attempt replaces.
    """
    write = batch_partition_writer(table_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write(moderated_posts(batch, read_stored(batch.sparkSession, watch_list_dir, WATCH_LIST_SCHEMA)), batch_id)

    return start_foreach_batch(table_stream(spark, source_dir, FEED_SCHEMA), sink, checkpoint, available_now=available_now)


def flagged_posts_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and flagged posts per author.

    Authors are skewed; the aggregation is combined inside each task before
    the shuffle, so a dominant author costs one row per task.
    """
    posts = feed_posts(spark, tables_dir)
    flagged = F.size(matched_terms(post_words("text"), WATCH_TERMS)) > 0
    return posts.groupBy("author").agg(F.count(F.lit(1)).alias("posts"),
                                       F.sum(flagged.cast("long")).alias("flagged"))


def flag_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts containing each watch-list term and its total occurrences.

    Per post, each term's occurrences are counted inside the word array, so
    the aggregation is a single global sum without exploding words.
    """
    posts = feed_posts(spark, tables_dir).select(post_words("text").alias("w"))
    aggs = []
    for i, term in enumerate(WATCH_TERMS):
        n = F.size(F.filter("w", _equals(term)))
        aggs += [F.sum((n > 0).cast("long")).alias(f"p{i}"), F.sum(n.cast("long")).alias(f"o{i}")]
    totals = posts.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("term"), F.coalesce(F.col(f"p{i}"), F.lit(0)).alias("posts"),
                              F.coalesce(F.col(f"o{i}"), F.lit(0)).alias("occurrences"))
                     for i, t in enumerate(WATCH_TERMS)])
    return totals.select(F.inline(rows))


def _equals(term: str):
    return lambda word: word == F.lit(term)


def reverse_domain_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys from post links: the host with its labels reversed."""
    posts = feed_posts(spark, tables_dir).select("post_id", url_host("link").alias("host"))
    return posts.where(F.col("host").isNotNull()).select("post_id", "host",
                                                         reverse_domain_key("host").alias("reverse_key"))


# Equivalent SQL (DuckDB) over ``feed_posts``: each post's watch-list matches.
_POST_TERMS_SQL = r"""WITH w AS (SELECT post_id, author, created_at,
    coalesce(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+'), []) AS words FROM feed_posts),
m AS (SELECT *, list_sort(list_distinct(list_filter(words, lambda x: x IN ('scam', 'spam', 'fake', 'hate')))) AS terms
      FROM w) """

# Equivalent SQL (DuckDB): flagged posts with their matched terms.
FLAGGED_POSTS_SQL = _POST_TERMS_SQL + "SELECT post_id, author, created_at, terms FROM m WHERE len(terms) > 0"

# Equivalent SQL (DuckDB): posts and flagged posts per author.
FLAGGED_POSTS_BY_AUTHOR_SQL = _POST_TERMS_SQL + """SELECT author, count(*)::BIGINT AS posts,
    sum((len(terms) > 0)::BIGINT)::BIGINT AS flagged FROM m GROUP BY author"""

# Equivalent SQL (DuckDB): posts and occurrences per watch-list term.
FLAG_TERM_COUNTS_SQL = _POST_TERMS_SQL + """, t(term) AS (VALUES ('scam'), ('spam'), ('fake'), ('hate'))
SELECT term, count(*) FILTER (WHERE list_contains(words, term))::BIGINT AS posts,
       coalesce(sum(len(list_filter(words, lambda x: x = term))), 0)::BIGINT AS occurrences
FROM t, m GROUP BY term"""

# Equivalent SQL (DuckDB): hosts of http(s) links and their reversed-label keys.
REVERSE_DOMAIN_KEYS_SQL = r"""WITH h AS (SELECT post_id,
    lower(regexp_extract(link, '^(?i:https?)://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)', 1)) AS host
    FROM feed_posts WHERE link IS NOT NULL)
SELECT post_id, host, CASE WHEN regexp_full_match(host, '[0-9]{1,3}(\.[0-9]{1,3}){3}') OR starts_with(host, '[')
    THEN host ELSE array_to_string(list_reverse(string_split(host, '.')), '.') END AS reverse_key
FROM h WHERE host <> ''"""
