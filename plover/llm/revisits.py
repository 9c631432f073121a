"""Web-archive revisit records resolved to the full responses they stand for.

When a server answers that a page has not changed, an archive stores a revisit record:
headers, but no body.  The body is that of the latest earlier full response from the
same address, provided that its validators (entity tag, or else the date of the last
change) agree.

Finding it is an as-of join.  Captures are dealt out by ranges of address and time and
sorted, so that each task walks over its range with the latest response in hand.  A
much visited address may fill many ranges; what a range lacks at its beginning comes
from a small table with the last response of each range.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Headers of a not-modified answer that replace stored ones.  Those that describe the body stay.
UPDATED_HEADERS = ("age", "cache-control", "date", "etag", "expires", "last-modified", "set-cookie", "vary", "via", "warning")
_RESPONSE = "struct<capture_id: long, captured_at: timestamp, payload_digest: string, headers: map<string, string>>"


def canonical_url(url: Column) -> Column:
    """Address without scheme, ``www.``, default port, fragment and final slash; host in lower case, parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(url, "(?s)#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://(www[0-9]*\.)?", "")
    host = F.regexp_replace(F.translate(F.regexp_extract(bare, r"^[^/?]*", 0), string.ascii_uppercase, string.ascii_lowercase), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"(?s)^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"(?s)\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(captures: DataFrame, work_dir: str) -> DataFrame:
    """One row for each revisit in ``captures`` with the response it stands for.

    ``captures`` needs ``capture_id, url, captured_at, kind`` (response or revisit),
    ``payload_digest`` and ``headers``, a map with names in lower case.  Returns
    ``capture_id, url, captured_at, status, response_id, payload_digest, headers``.
    ``status`` is ``resolved``, ``changed`` when the validators of the latest earlier
    response differ, ``unchecked`` when there is none to compare, or ``missing`` when
    there is no earlier response.  Only resolved rows have a response; their headers are
    its own, updated by those of the revisit that may change without the body.

    Of responses at the same moment the one with the greatest id counts, and a response
    counts as earlier than a revisit at the same moment.  Captures without address or
    time are never matched; revisits among them are ``missing``.  Other columns and
    kinds are left out.
    """
    spark = captures.sparkSession
    fields = ["capture_id", "captured_at", "payload_digest", "headers"]
    ordered = (captures.where("kind IN ('response', 'revisit')")
               .select("kind", "url", canonical_url(F.col("url")).alias("site"), *fields)
               .where("kind = 'revisit' OR (site IS NOT NULL AND captured_at IS NOT NULL)")
               .withColumn("_order", F.when(F.col("kind") == "revisit", 1).otherwise(0))
               .repartitionByRange("site", "captured_at", "_order", "capture_id")
               .sortWithinPartitions("site", "captured_at", "_order", "capture_id").drop("_order"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, latest, site = TaskContext.get().partitionId(), None, None
        schema = None
        for batch in batches:
            schema = batch.schema
            responses = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("kind", "site", *fields))):
                if row[0] == "response":
                    latest, site = dict(zip(fields, row[2:])), row[1]
                responses.append(latest if row[0] == "revisit" and row[1] is not None and row[1] == site and row[3] is not None else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * batch.num_rows, pa.int32()), pa.array(responses, kinds)],
                                             names=[*batch.schema.names, "part", "response"])
        if latest is not None:
            last = {"kind": "last", "site": site}
            yield pa.RecordBatch.from_arrays([*(pa.array([last.get(f.name)], f.type) for f in schema), pa.array([part], pa.int32()), pa.array([latest], kinds)],
                                             names=[*schema.names, "part", "response"])

    kinds = pa.struct([("capture_id", pa.int64()), ("captured_at", pa.timestamp("us", "UTC")), ("payload_digest", pa.string()),
                       ("headers", pa.map_(pa.string(), pa.string()))])
    schema = ("kind string, url string, site string, capture_id long, captured_at timestamp, payload_digest string, "
              f"headers map<string, string>, part int, response {_RESPONSE}")
    path = f"{work_dir.rstrip('/')}/walked"
    ordered.mapInArrow(walk, schema).write.partitionBy("kind").parquet(path)
    walked = spark.read.schema(schema).parquet(path)

    # the last response of each range, by address; an address has at most one in each range
    lasts = (walked.where("kind = 'last'").groupBy(F.col("site").alias("_site"))
             .agg(F.array_sort(F.collect_list(F.struct("part", F.col("response.capture_id").alias("id")))).alias("_lasts")))
    last_responses = walked.where("kind = 'last'").select(F.col("response").alias("_last"))
    revisits = walked.where("kind = 'revisit'")
    before = F.filter("_lasts", lambda x: x["part"] < F.col("part"))
    carried = (revisits.where("response IS NULL AND captured_at IS NOT NULL").join(lasts, F.col("site") == F.col("_site"), "left")
               .withColumn("_id", F.when(F.size(before) > 0, F.element_at(before, -1)["id"]))
               .join(last_responses, F.col("_id") == F.col("_last.capture_id"), "left")
               .withColumn("response", F.col("_last")).select(*revisits.columns))
    all_revisits = carried.unionByName(revisits.where("response IS NOT NULL OR captured_at IS NULL"))

    old, new = F.col("response.headers"), F.col("headers")
    tags = (F.regexp_replace(old["etag"], "^W/", ""), F.regexp_replace(new["etag"], "^W/", ""))
    dates = (old["last-modified"], new["last-modified"])
    agree = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    status = (F.when(F.col("response").isNull(), "missing").when(agree.isNull(), "unchecked").when(agree, "resolved").otherwise("changed"))
    updates = F.map_filter(F.coalesce(new, F.create_map().cast("map<string,string>")), lambda k, _: k.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda k, _: ~F.array_contains(F.map_keys(updates), k)), updates)
    resolved = F.col("status") == "resolved"
    return (all_revisits.withColumn("status", status)
            .select("capture_id", "url", "captured_at", "status", F.when(resolved, F.col("response.capture_id")).alias("response_id"),
                    F.when(resolved, F.col("response.payload_digest")).alias("payload_digest"), F.when(resolved, merged).alias("headers")))
