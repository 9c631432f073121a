"""Moderation by a changing watch list, against a plain search of every post."""

from __future__ import annotations

import datetime as dt
import random
import re

from plover.plans import feed
from plover.streaming.runner import drain, read_batches


def test_posts_are_checked_against_the_list_of_their_time(spark, scratch):
    rng, day = random.Random(3), lambda n: dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    changes = [("a b", True, 0), ("B", True, 2), ("b", True, 0), ("a b a", True, 1), ("a b", False, 3), ("a b", True, 5), ("!", True, 0), ("é ß", True, 0)]
    texts = [None, "", "É,ß", "a b a b a b a", *("".join(rng.choice(["a", "b", "A", "x", "é"]) + rng.choice([" ", "-", ", #", ""]) for _ in range(rng.randint(1, 12))) for _ in range(120))]
    posts = [(i, "w", day(rng.randint(0, 6)), "en", t, None) for i, t in enumerate(texts)]  # posts made up for the test
    posts.append(posts[3])  # repeated whole
    expected = []
    for post_id, author, created, _, text, _ in posts:
        words, found = re.findall(r"[^\W_]+", (text or "").lower()), []
        for entry in {e for e, *_ in changes}:
            state = [on for e, on, at in sorted(changes, key=lambda c: c[2]) if e == entry and day(at) <= created]
            phrase = re.findall(r"[^\W_]+", entry.lower())
            if phrase and state and state[-1]:
                found += [entry for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        if found:
            expected.append((post_id, author, created, sorted(set(found)), len(found)))
    listed = [(e, on, day(at)) for e, on, at in changes]
    spark.createDataFrame(listed, feed.WATCH_LIST_SCHEMA).write.parquet(f"{scratch}/list")
    for part in (posts[:60], posts[60:]):  # the second part comes after a restart
        spark.createDataFrame(part, feed.FEED_SCHEMA).write.mode("append").parquet(f"{scratch}/topic")
        drain(feed.start_moderation(spark, *[f"{scratch}/{d}" for d in ("topic", "list", "flagged", "checkpoint")]))
    found = read_batches(spark, f"{scratch}/flagged", feed.MODERATED_SCHEMA).collect()
    assert sorted((r.post_id, r.author, r.created_at.astimezone(dt.timezone.utc), r.entries, r.occurrences) for r in found) == sorted(expected)
