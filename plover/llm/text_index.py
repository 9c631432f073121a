"""Exact duplicates through an extendible-hash index on shared files.

The index is a set of bucket files and a directory.  The directory has an entry for
each value of the first ``depth`` bits of a text's key; several entries may share a
bucket.  A bucket with too many texts is split by one more bit, and when it already
uses all bits of the directory, the directory doubles.  So bucket sizes stay even
without rehashing what is stored elsewhere.

Every bucket covers a range of keys and is written by one task, its owner.  Copies of
a text are merged before they reach it, so a text with very many copies is one row
there.  Texts whose 64-bit keys collide lie next to each other in the bucket, as a
chain, and are told apart by comparing their 32-byte SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.text import ascii_lower
from plover.session import new_run_dir
from plover.sources.files import read_table

#: Bits by which texts are counted for the directory, and thus its greatest depth.
MOST_BITS = 14


def split_buckets(counts: dict[int, int], capacity: int, bits: int = MOST_BITS) -> tuple[int, list[int]]:
    """Depth of the directory, and for each of its entries the number of its bucket.

    ``counts`` has the number of texts by the first ``bits`` bits of their keys.
    Buckets start as one and split while they hold over ``capacity`` texts and bits are
    left; they are numbered by key range.
    """
    sums = [0]
    for prefix in range(1 << bits):
        sums.append(sums[-1] + counts.get(prefix, 0))
    buckets, waiting = [], [(0, 0)]  # the bits a bucket uses, and their value
    while waiting:
        used, value = waiting.pop()
        first, last = value << (bits - used), (value + 1) << (bits - used)
        if used < bits and sums[last] - sums[first] > capacity:
            waiting += [(used + 1, 2 * value + 1), (used + 1, 2 * value)]
        else:
            buckets.append((used, value))
    depth = max(used for used, _ in buckets)
    directory = [number for number, (used, _) in enumerate(buckets) for _ in range(1 << (depth - used))]
    return depth, directory


def index_texts(docs: DataFrame, path: str, capacity: int = 500_000) -> tuple[DataFrame, DataFrame]:
    """Build the index of the texts in ``docs`` under ``path``.

    Returns the documents as ``doc_id, key, digest`` and the index, one row for each
    different text: ``bucket, key, digest, keep_id`` (greatest doc_id) and
    ``group_size``.  Texts count as equal when they are after lower-casing A-Z; null
    counts as empty.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))
    docs.select("doc_id", digest.alias("digest")).withColumn("key", F.xxhash64("digest")).write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    texts = keys.groupBy("key", "digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    texts.write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    prefix = F.shiftrightunsigned("key", 64 - MOST_BITS)
    counts = {r["prefix"]: r["count"] for r in texts.groupBy(prefix.alias("prefix")).count().collect()}
    depth, directory = split_buckets(counts, capacity)
    entry = F.shiftrightunsigned("key", 64 - depth).cast("int") if depth else F.lit(0)
    bucket = F.element_at(F.lit(directory), entry + 1)
    (texts.withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "key", "digest")
     .write.partitionBy("bucket").parquet(f"{path}/buckets"))
    schema = "key long, digest binary, keep_id long, group_size long, bucket int"
    return keys, spark.read.schema(schema).parquet(f"{path}/buckets")


def exact_duplicates(docs: DataFrame, work_dir: str) -> DataFrame:
    """For every document the one of its copies that stays, the one with the greatest ``doc_id``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Null ids are smaller
    than all others.  Rows with the same id and text can't be told apart; they are all
    kept or all dropped.
    """
    keys, index = index_texts(docs, work_dir)
    index = index.select(F.col("key").alias("_key"), F.col("digest").alias("_digest"), "keep_id", "group_size")
    return (keys.join(index, (F.col("key") == F.col("_key")) & (F.col("digest") == F.col("_digest")))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "text-index"))


DUPLICATE_DOCUMENTS_SQL = """
WITH normal AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normal WINDOW same AS (PARTITION BY text)
"""
