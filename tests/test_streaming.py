"""Streams: batch equality over several files and restart from the checkpoint."""

from __future__ import annotations

from plover.plans import words


def _split(spark, src, folder, parts):
    lines = spark.read.parquet(f"{src}/text_lines.parquet")
    chunks = lines.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _add(part, source, i):
    import glob
    import os
    import shutil
    os.makedirs(source, exist_ok=True)
    for j, f in enumerate(sorted(glob.glob(f"{part}/*.parquet"))):
        shutil.copy(f, f"{source}/lines-{i}-{j}.parquet")


def test_word_count_stream_restart(spark, small_tables, scratch):
    parts = _split(spark, small_tables, f"{scratch}/split", 3)
    source = f"{scratch}/source"
    _add(parts[0], source, 0)
    _add(parts[1], source, 1)
    words.word_count_stream_job(spark, source, f"{scratch}/counts", f"{scratch}/ckpt", max_files_per_trigger=1)
    # A second run from the same checkpoint with one more file: nothing lost, nothing repeated.
    _add(parts[2], source, 2)
    words.word_count_stream_job(spark, source, f"{scratch}/counts", f"{scratch}/ckpt", max_files_per_trigger=1)
    words.word_count_stream_job(spark, source, f"{scratch}/counts", f"{scratch}/ckpt", max_files_per_trigger=1)
    got = {r.word: r["count"] for r in words.read_word_counts(spark, f"{scratch}/counts").collect()}
    expected = {r.word: r["count"] for r in words.word_count_normalized_report(spark, small_tables).collect()}
    assert got == expected


def test_failsafe_stream_restart_keeps_each_message_once(spark, small_tables, scratch):
    from pyspark.sql import functions as F

    from plover.plans import events
    msgs = spark.read.parquet(f"{small_tables}/tracking_messages.parquet")
    cut = msgs.selectExpr("percentile_approx(unix_micros(arrival_time), 0.5) AS m").first().m
    early = msgs.where(F.unix_micros("arrival_time") < cut)
    late = msgs.where(F.unix_micros("arrival_time") >= cut)
    early.coalesce(1).write.parquet(f"{scratch}/early")
    late.coalesce(1).write.parquet(f"{scratch}/late")
    source = f"{scratch}/topic"
    _add(f"{scratch}/early", source, 0)
    out = [f"{scratch}/events", f"{scratch}/dead", f"{scratch}/ckpt"]
    events.failsafe_ingest_job(spark, source, *out)
    _add(f"{scratch}/late", source, 1)
    events.failsafe_ingest_job(spark, source, *out)
    events.failsafe_ingest_job(spark, source, *out)
    good = spark.read.parquet(out[0]).select("message_id")
    bad = spark.read.parquet(out[1]).select("message_id")
    ids = [r.message_id for r in good.unionByName(bad).collect()]
    assert len(ids) == len(set(ids)) == msgs.select("message_id").distinct().count()
