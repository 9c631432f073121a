"""Benchmark items that reappear in documents, also with other names and numbers.

A question keeps its form when its numbers, names and units are exchanged.  So texts
are first turned into templates, in which typed placeholders stand for these.  Windows
of a template are hashed and joined with the windows of the benchmark's templates.

Names are known by their capitals, which a copy may have changed.  So each text is read
in three ways: with placeholders for names, numbers and units; for numbers and units
only; and word for word.  The last two ignore case.

A template alone could fit by chance.  Two checks follow for each document and item:
enough of the item's windows must occur, and the slots must be filled consistently,
so that each value of the item always stands for the same value in one occurrence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.sources.files import read_table

#: Words in a window, and how many of them at least must be literal where it has placeholders.
WINDOW, LITERAL = 8, 4
#: Bits of the filter that lets most windows of documents skip the join; 1 MB at any size of the benchmark.
FILTER_BITS = 1 << 23
REMEMBERED_WORDS = 1_000_000
#: How many words apart, at least, parts of one occurrence may be moved by insertions.
MIN_REACH = 64

#: Units of measure, in full and as symbols.
UNITS = frozenset("""m km cm mm mi ft in yd g kg mg lb oz l ml gal s ms min h hr hrs w kw kwh v a j kj n pa hz khz mhz ghz
metre metres meter meters kilometre kilometres kilometer kilometers centimetre centimetres centimeter centimeters mile miles
foot feet inch inches yard yards gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters gallon
gallons second seconds minute minutes hour hours day days week weeks month months year years degree degrees percent dollar
dollars euro euros cent cents""".split())
_NUMBER = re.compile(r"[-+]?[$€£]?[0-9][0-9.,:/]*%?")
_EDGES = ".,;:!?\"'()[]{}*#$%&|"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_type(word: str) -> tuple[str, str]:
    """The word without punctuation, and what stands for it in a template."""
    bare = word.strip(_EDGES)
    if _NUMBER.fullmatch(bare):
        return bare, "<number>"
    if bare.lower() in UNITS:
        return bare.lower(), "<unit>"
    if bare[:1].isupper() and bare[1:].islower():
        return bare.lower(), "<name>"
    return bare.lower(), bare.lower()


class WordTable(dict):
    """Numbers words as they first come, -1 for mere punctuation, with the hashes of what stands for them in each way of reading.

    Hashes of placeholders are odd and those of literal words even, so the slots can be
    told from the hashes.
    """

    def __init__(self):
        super().__init__()
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.bare = []
        self.codes = np.zeros((1024, 3), np.uint64)

    def __missing__(self, word: str) -> int:
        import xxhash
        bare, kind = word_type(word)
        if not bare:
            self[word] = -1
            return -1
        self[word] = n = len(self.bare)
        if n == len(self.codes):
            self.codes = np.concatenate((self.codes, np.zeros_like(self.codes)))
        self.bare.append(bare)
        literal = xxhash.xxh64_intdigest(bare) & ~1
        typed = literal if kind == bare else xxhash.xxh64_intdigest(kind) | 1
        self.codes[n] = typed, literal if kind == "<name>" else typed, literal
        return n

    def read(self, text: str) -> np.ndarray:
        """The numbers of the words of ``text``."""
        if len(self) > REMEMBERED_WORDS:
            self.forget()
        words = text.split()
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return ids[ids >= 0]


def hash_runs(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, a column for each way of reading; there must be so many words."""
    def joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
        both = ((left[:len(right) - size] * _MIX) ^ right[size:]) * _MIX
        return both ^ (both >> np.uint64(29))

    whole, covered, part, size = None, 0, codes, 1
    while True:  # runs of doubling length, put together as the binary digits of the width say
        if width & size:
            whole = part if whole is None else joined(whole, part, covered)
            covered += size
        if covered == width:
            return whole + np.arange(codes.shape[1], dtype=np.uint64)
        part, size = joined(part, part, size), 2 * size


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, item_copy, way, width, size, window, at, slots`` for the windows of the benchmark.

    ``item_copy`` stands for the text and ``way`` for how it is read, which gives ``size``
    different windows.  An item shorter than a window is a window of its own ``width``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        table = WordTable()
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = table.read(text or "")
                width = min(WINDOW, len(ids))
                if not width:
                    continue
                codes = table.codes[ids]
                slots, hashes = (codes & np.uint64(1)).astype(bool), hash_runs(codes, width).view(np.int64)
                for way in range(codes.shape[1]):
                    places = [a for a in range(len(hashes)) if slots[a:a + width, way].sum() <= max(0, width - LITERAL)]
                    copy, size = xxhash.xxh64_intdigest(text) >> 1, len({hashes[a, way] for a in places})
                    rows += [(item, copy, way, width, size, int(hashes[a, way]), a, [table.bare[ids[n]] for n in range(a, a + width) if slots[n, way]])
                             for a in places]
            if rows:
                kinds = [pa.int64()] * 7 + [pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["item_id", "item_copy", "way", "width", "size", "window", "at", "slots"]
    return (benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
            .mapInArrow(cut, "item_id long, item_copy long, way long, width long, size long, window long, at long, slots array<string>"))


def _document_windows(docs: DataFrame, passing: np.ndarray, widths: list[int]) -> DataFrame:
    """``doc_id, copy, window, at, slots`` for the windows that the filter ``passing`` lets through; ``copy`` stands for the text."""
    known = docs.sparkSession.sparkContext.broadcast(passing)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        table, bits = WordTable(), known.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = table.read(text or "")
                codes = table.codes[ids]
                for width in widths:
                    if len(ids) < width:
                        continue
                    hashes = hash_runs(codes, width)
                    places, ways = np.nonzero(bits[hashes & np.uint64(FILTER_BITS - 1)])
                    if len(places):
                        copy, found = xxhash.xxh64_intdigest(text) >> 1, hashes[places, ways].view(np.int64).tolist()
                        rows += [(doc, copy, window, a, [table.bare[ids[n]] for n in range(a, a + width) if codes[n, way] & np.uint64(1)])
                                 for window, a, way in zip(found, places.tolist(), ways.tolist())]
            if rows:
                kinds = [pa.int64()] * 4 + [pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["doc_id", "copy", "window", "at", "slots"]
    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, copy long, window long, at long, slots array<string>"))


def _filter(windows: DataFrame) -> np.ndarray:
    """A bit for each remainder of the hashes in ``windows``, put together from at most FILTER_BITS distinct ones."""
    bits = np.zeros(FILTER_BITS, bool)
    rows = windows.select(F.pmod(F.shiftrightunsigned("window", 0), F.lit(FILTER_BITS)).cast("int").alias("bit")).distinct()
    for r in rows.toLocalIterator(prefetchPartitions=True):
        bits[r["bit"]] = True
    return bits


def _surplus(pairs: set[tuple[str, str]]) -> int:
    """How many pairs give a value of the item one more counterpart."""
    return len(pairs) - len({own for own, _ in pairs})


def judge_hits(hits: list[dict], coverage: float, consistency: float) -> tuple[float, float, bool]:
    """Coverage, consistency and whether any value differs, for the best occurrence of an item in a document.

    A window's hit has ``way, size, window, at, slots`` of the item, and ``doc_at`` and
    ``doc_slots``.  Hits at the same distance from their places in the item are a piece of
    one occurrence.  Pieces with equal values are put together wherever they stand.  An
    occurrence with insertions has pieces with other values too.  They are put together if
    they agree and lie within about twice the item's length, so that the work grows with the
    number of pieces, not with its square.  Coverage is that of the way of reading that finds most.
    """
    placed: dict[int, tuple[set, set]] = {}
    for hit in hits:
        windows, pairs = placed.setdefault(hit["doc_at"] - hit["at"], (set(), set()))
        windows.add((hit["way"], hit["size"], hit["window"]))
        pairs.update(zip(hit["slots"], hit["doc_slots"]))
    filled: dict[frozenset, tuple[set, set]] = {}
    for start, (windows, pairs) in placed.items():
        found, starts = filled.setdefault(frozenset(pairs), (set(), set()))
        found |= windows
        starts.add(start)
    pieces = sorted(((pairs, *rest) for pairs, rest in filled.items()), key=lambda p: (-len(p[1]), sorted(p[0])))
    reach = max(MIN_REACH, 2 * max(hit["size"] for hit in hits))

    occurrences: list[tuple[set, set]] = []
    begun: dict[int, list[int]] = {}  # occurrences by where they begin

    def near(starts: set[int]) -> set[int]:
        blocks = {start // reach + step for start in starts for step in (-1, 0, 1)}
        return {n for block in blocks for n in begun.get(block, ())}

    for pairs, windows, starts in pieces:
        agreeing = [occurrences[n] for n in near(starts) if _surplus(occurrences[n][0] | pairs) == _surplus(occurrences[n][0])]
        for known, found in agreeing:
            known |= pairs
            found |= windows
        if not agreeing:
            for block in {start // reach for start in starts}:
                begun.setdefault(block, []).append(len(occurrences))
            occurrences.append((set(pairs), set(windows)))

    def judged(pairs: set, windows: set) -> tuple[float, float, bool]:
        counts = Counter((way, size) for way, size, _ in windows)
        return (max(n / size for (_, size), n in counts.items()), 1 - _surplus(pairs) / len(pairs) if pairs else 1.0,
                any(own != value for own, value in pairs))

    def worth(result: tuple[float, float, bool]) -> tuple:
        return result[0] >= coverage and result[1] >= consistency, result[0], result[1], not result[2]

    best = max((judged(*o) for o in occurrences), key=worth)
    if worth(best)[0]:
        return best
    for n, p in sorted((n, p) for p, (_, _, starts) in enumerate(pieces) for n in near(starts)):  # a few values may disagree
        (known, found), (pairs, windows, _) = occurrences[n], pieces[p]
        if not windows <= found and _surplus(known | pairs) <= (1 - consistency) * len(known | pairs):
            known |= pairs
            found |= windows
    return max((judged(*o) for o in occurrences), key=worth)


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, consistency: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` ``item_id, text``.  Returns
    ``doc_id, item_id``, the share of the item's windows found (``coverage``, at least as
    given), the share of slot values that always stand for the same value
    (``consistency``, likewise), and ``reworded``: whether any value differs.

    Null texts are empty, and rows without an id are left out.  An item shorter than a
    window must occur whole, so one of a single word is found wherever the word stands.
    Of several texts with the same id, the one that fits best counts.
    """
    items = _item_windows(benchmark)
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())
    found = _document_windows(docs, _filter(items), widths).withColumnsRenamed({"window": "_window", "at": "doc_at", "slots": "doc_slots"})
    hit = F.struct("way", "size", "window", "at", "slots", "doc_at", "doc_slots")
    shared = (found.join(items, F.col("window") == F.col("_window"))
              .groupBy("doc_id", "copy", "item_id", "item_copy").agg(F.collect_list(hit).alias("hits")).select("doc_id", "item_id", "hits"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge_hits(hits.as_py(), coverage, consistency) for hits in batch.column(2)]
            if judged:
                columns = [pa.array(c, k) for c, k in zip(zip(*judged), (pa.float64(), pa.float64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=names)

    names = ["doc_id", "item_id", "coverage", "consistency", "reworded"]
    best = F.max(F.struct("coverage", "consistency", (~F.col("reworded")).alias("same"))).alias("_best")
    return (shared.mapInArrow(judge, "doc_id long, item_id long, coverage double, consistency double, reworded boolean")
            .where((F.col("coverage") >= coverage) & (F.col("consistency") >= consistency))
            .groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "_best.coverage", "_best.consistency", (~F.col("_best.same")).alias("reworded")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
