"""Similarity join of texts by the Jaccard similarity of their word shingles.

A text is the set of its runs of ``width`` words.  Two texts are linked when their sets
share a large enough part of their union.  Of interest are the groups that the links
form, so relations between sets save most of the work:

* Equal sets are one node.
* An inverted index lists sets under their first shingle in each of several random
  orders.  Sets as similar as asked for share at least one list, but for a chance of
  ``(1 - threshold) ** ORDERS``, below 1e-11 at a threshold of 0.85.
* Lists are sorted by size, and blocks of sets too small for the one at hand are skipped.
* A bitmap with the parity of a set's shingles bounds the difference of two sets from
  below.  It rules out nearly all pairs that are not links.
* A pair counts only in the first list that both sets are in.
* When a set is clearly similar to a member of a group, its links to the other members
  follow for what is asked, and they are not computed.  Doubtful pairs are all kept.

What remains is compared shingle by shingle.  Should a pair taken for clear turn out not
to be a link, the answers derived from it are void; the lists are then gone through once
more, and less is taken for clear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.components import connected_components
from plover.session import new_run_dir
from plover.sources.files import read_table

#: Random orders of shingles, and so lists for each set.
ORDERS = 14
#: Sets of a list that one task compares with each other; longer lists are dealt out by pairs of blocks.
BLOCK = 4096
#: A bitmap shows too small a difference where shingles share a bit.  A pair is clear when it would be a link
#: even with so many standard deviations more of such cases than expected; the next value is for another try.
MARGINS = (7.0, 14.0, 28.0, float("inf"))
#: Bits of the filter that selects the sets to be compared in full; 8 MB at any number of sets.
FILTER_BITS = 1 << 23
REMEMBERED_WORDS = 1_000_000
_ODD = np.random.default_rng(5).integers(0, 1 << 63, ORDERS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        import xxhash
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, or of the whole text if it has fewer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    words = text.lower().split()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(codes):
        return codes
    n = max(1, len(codes) - width + 1)
    runs = np.full(n, min(len(codes), width), np.uint64)
    for k in range(min(len(codes), width)):
        runs = _mixed(runs + codes[k:k + n])
    return np.unique(runs)


def parity_bitmap(values: np.ndarray) -> bytes:
    """A bit for each remainder of the hashes, set when an odd number of them has it; at least as many bits as hashes."""
    bits = max(1024, 1 << (len(values) - 1).bit_length())
    return np.packbits((np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(bool), bitorder="little").tobytes()


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, number of shingles and key of the set; for the first document of a set in a task also bitmap and lists."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                values = shingles(text or b"", width, hashes)
                if not len(values):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                key = set_key(values)
                if key in seen:
                    rows.append((doc_id, len(values), key, None, None))
                    continue
                if len(seen) < REMEMBERED_WORDS:
                    seen.add(key)
                firsts = [int(_mixed(values * odd).min()) for odd in _ODD]
                lists = (_mixed(np.array(firsts, np.uint64) + np.arange(ORDERS, dtype=np.uint64))).view(np.int64)
                rows.append((doc_id, len(values), key, parity_bitmap(values), lists))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n", "key", "bitmap", "lists"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profile, "doc_id long, n long, key long, bitmap binary, lists array<long>")


def set_key(values: np.ndarray) -> int:
    """A 64-bit key of a whole set."""
    import xxhash
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(values.tobytes()))))


def listed_pairs(keys: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], earlier: np.ndarray, most: float,
                 margin: float) -> list[tuple[int, int, bool]]:
    """Pairs of a list's sets that must be compared in full, and whether they are clear.

    ``earlier`` has the lists that came before this one, a row for each set.  ``most`` is
    the largest difference of two linked sets as a part of their summed sizes.  Sets are taken by size.  Each is compared with the smaller ones of which
    enough could be shared, and with one of a group only if it is clearly similar.
    """
    order = np.lexsort((keys, sizes))
    keys, sizes, earlier = keys[order], sizes[order], earlier[order]
    rows = [np.frombuffer(bitmaps[k], np.uint64) for k in order]
    widths = np.array([len(r) for r in rows])
    classes = {w: (at := np.flatnonzero(widths == w), np.stack([rows[k] for k in at])) for w in np.unique(widths).tolist()}
    group, pairs = np.arange(len(keys)), []
    least = np.searchsorted(sizes, np.ceil(sizes * (1 - most) / (1 + most) - 1e-9))  # skips blocks of sets too small
    for k in range(1, len(keys)):
        row, width = rows[k], int(widths[k])
        near, apart = [], []
        while width and width >= widths[least[k]]:
            if width in classes:
                at, bits = classes[width]
                lo, hi = np.searchsorted(at, (least[k], k))
                if lo < hi:
                    near.append(at[lo:hi])
                    found = np.bitwise_count(bits[lo:hi] ^ row).sum(1, dtype=np.int64)
                    apart.append(np.stack((found, np.full(hi - lo, 64 * width))))
            if width == 1:
                break
            width //= 2
            row = row[:width] ^ row[width:]
        if not near:
            continue
        near, (found, bits) = np.concatenate(near), np.concatenate(apart, axis=1)
        allowed = most * (sizes[near] + sizes[k])
        kept = found <= allowed + 1e-9
        near, found, bits, allowed = near[kept], found[kept], bits[kept], allowed[kept]
        if not len(near):
            continue
        guess = -0.5 * bits * np.log(np.maximum(1 - 2 * found / bits, 1e-9))
        hidden = guess * guess / (2 * bits)  # cases of shingles that share a bit, as expected
        sure = found + 2 * (1 + np.ceil(hidden + margin * np.sqrt(hidden + 1e-6))) <= allowed
        surest = np.lexsort((guess / allowed, ~sure))
        near, sure = near[surest], sure[surest]
        new = ~(earlier[near] == earlier[k]).any(1)
        while len(near) and sure[0]:
            if new[0]:
                pairs.append((int(keys[near[0]]), int(keys[k]), True))
            group[group == group[near[0]]] = group[k]
            rest = group[near] != group[k]
            near, sure, new = near[rest], sure[rest], new[rest]
        pairs += [(int(keys[n]), int(keys[k]), False) for n in near[new]]
    return pairs


def _candidates(sets: DataFrame, work_dir: str, most: float, margin: float) -> DataFrame:
    """Pairs ``a, b, clear`` from all lists of the index."""
    spark = sets.sparkSession
    entries = (sets.select("lists", F.posexplode("lists").alias("order", "list"), "key", "n", "bitmap")
               .withColumn("earlier", F.slice("lists", 1, F.col("order"))).drop("lists", "order"))
    (entries.groupBy("list").count().where(F.col("count") > BLOCK)
     .select(F.col("list").alias("_list"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).write.parquet(f"{work_dir}/long-lists"))
    long_lists = spark.read.schema("_list long, blocks int").parquet(f"{work_dir}/long-lists")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = (entries.join(long_lists, F.col("list") == F.col("_list"), "left")
             .withColumn("other", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
             .withColumn("cell", F.when(F.col("blocks").isNull(), F.col("list"))
                         .otherwise(F.xxhash64("list", F.least(own, "other"), F.greatest(own, "other")))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def pairs_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
            cells, keys, sizes = (table.column(c).to_numpy() for c in ("cell", "key", "n"))
            edges = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
            found = []
            for start, end in zip(edges[:-1], edges[1:]):
                if end - start > 1:
                    found += listed_pairs(keys[start:end], sizes[start:end], table.column("bitmap").slice(start, end - start).to_pylist(),
                                          np.array(table.column("earlier").slice(start, end - start).to_pylist(), np.int64), most, margin)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int64(), pa.bool_()))], names=["a", "b", "clear"])

        for batch in batches:
            if batch.num_rows:
                cells = batch.column("cell").to_numpy()
                cut = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
                if cut:
                    yield from pairs_of(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                    waiting = []
                elif waiting and waiting[-1].column("cell")[-1].as_py() != cells[0]:
                    yield from pairs_of(pa.Table.from_batches(waiting))
                    waiting = []
                waiting.append(batch.slice(cut))
        if waiting:
            yield from pairs_of(pa.Table.from_batches(waiting))

    return (dealt.select("cell", "key", "n", "bitmap", "earlier").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compared, "a long, b long, clear boolean")
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("clear").alias("clear")))


def _full_sets(docs: DataFrame, width: int, wanted: DataFrame) -> DataFrame:
    """``key`` and ``shingles`` of the sets in ``wanted``, and of a few more."""
    bits = np.zeros(FILTER_BITS, bool)
    for r in wanted.select(F.pmod("key", F.lit(FILTER_BITS)).cast("int").alias("bit")).distinct().toLocalIterator(prefetchPartitions=True):
        bits[r["bit"]] = True
    known = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, passing, seen = WordHashes(), np.unpackbits(known.value), set()
        for batch in batches:
            keys, found = [], []
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                values = shingles(text, width, hashes)
                if len(values) and passing[(key := set_key(values)) % FILTER_BITS] and key not in seen:
                    if len(seen) < REMEMBERED_WORDS:
                        seen.add(key)
                    keys.append(key)
                    found.append(values.view(np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found, pa.list_(pa.int64()))], names=["key", "shingles"])

    return docs.where("text IS NOT NULL").select("text").mapInArrow(cut, "key long, shingles array<long>").dropDuplicates(["key"])


def similar_texts(docs: DataFrame, work_dir: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts that are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Two texts are
    linked when 100 times their common shingles are at least ``percent`` times all their
    shingles.  Returns one row for each of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` of the group.  Texts without words and null
    texts are linked with nothing.  Null ids stay null and never name a group with others in it.
    """
    spark = docs.sparkSession
    most = (100 - percent) / (100 + percent)
    _profiles(docs, width).write.parquet(f"{work_dir}/profiles")
    profiles = spark.read.parquet(f"{work_dir}/profiles")
    sets = profiles.where("lists IS NOT NULL").dropDuplicates(["key"])
    for turn, margin in enumerate(MARGINS):
        _candidates(sets, f"{work_dir}/{turn}", most, margin).write.parquet(f"{work_dir}/{turn}/pairs")
        pairs = spark.read.schema("a long, b long, clear boolean").parquet(f"{work_dir}/{turn}/pairs")
        full = _full_sets(docs, width, pairs.select(F.explode(F.array("a", "b")).alias("key")))
        full.write.parquet(f"{work_dir}/{turn}/full")
        full = spark.read.schema("key long, shingles array<long>").parquet(f"{work_dir}/{turn}/full")
        first, second = (full.select(F.col("key").alias(f"_{c}"), F.col("shingles").alias(f"_in_{c}")) for c in "ab")
        common = F.size(F.array_intersect("_in_a", "_in_b"))
        (pairs.join(first, F.col("a") == F.col("_a")).join(second, F.col("b") == F.col("_b"))
         .select("a", "b", "clear", (100 * common >= percent * (F.size("_in_a") + F.size("_in_b") - common)).alias("linked"))
         .write.parquet(f"{work_dir}/{turn}/compared"))
        compared = spark.read.schema("a long, b long, clear boolean, linked boolean").parquet(f"{work_dir}/{turn}/compared")
        if compared.where("clear AND NOT linked").isEmpty():
            break
    groups = connected_components(compared.where("linked").select("a", "b"), f"{work_dir}/components")
    member = (profiles.select("doc_id", "n", "key").join(groups, F.col("key") == F.col("node"), "left")
              .select("doc_id", "n", F.coalesce("component", "key").alias("group")))
    smallest = member.where("group IS NOT NULL").groupBy(F.col("group").alias("_group")).agg(F.min("doc_id").alias("_least"))
    return (member.join(smallest, F.col("group") == F.col("_group"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("_least", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return similar_texts(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "shingle-join"), width=4, percent=85)
