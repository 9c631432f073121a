"""Stretches of words that repeat with a period, such as lists stuck in a loop.

Texts are put into a grammar by recompression.  Two steps take turns: blocks of one
symbol become a symbol of their own, and so do pairs of a left and a right symbol, for
which every symbol gets a random side.  The text shrinks by a part each time.  As the
steps depend on neighbours only, equal stretches turn into equal symbols but for their
edges, so the grammar tells in a few steps a level how far two places agree.

A run of period p that is at least four periods long agrees with itself, p words further,
for three periods.  So for each p it is enough to try every 3p-th word.  These grids grow
like n log n together.  Where the word at hand comes back after p words, the grammar
gives the exact ends of the run.

Many texts share one grammar, as all of it is arrays.  A symbol that never comes again
ends each text, so no run crosses texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many periods and words.
PERIODS, LEAST = 4, 6
#: Texts are put together until they have so many words; a longer text goes alone.
WORDS_TOGETHER = 300_000
REMEMBERED_WORDS = 1_000_000


@dataclass
class Level:
    """The text in symbols: where each starts (and where the text ends), and of which letter each is how many.

    ``starts`` counts in words.  Neighbours never have the same letter; its number says what it is made of.
    """
    letters: np.ndarray
    repeats: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray  # words in one letter

    def reversed(self) -> Level:
        return Level(self.letters[::-1], self.repeats[::-1], self.starts[-1] - self.starts[::-1], self.sizes[::-1])


def _blocks(letters: np.ndarray, starts: np.ndarray) -> Level:
    """Join equal neighbours."""
    first = np.flatnonzero(np.concatenate(([True], letters[1:] != letters[:-1])))
    ends = np.append(first, len(letters))
    return Level(letters[first], np.diff(ends), starts[ends], (starts[first + 1] - starts[first]))


def recompress(words: np.ndarray, seed: int = 11) -> list[Level]:
    """The levels of the grammar of ``words``, from the words themselves up to where nothing repeats."""
    rng = np.random.default_rng(seed)
    levels = [_blocks(words, np.arange(len(words) + 1))]
    while True:
        below = levels[-1]
        # A block and a lone letter are different symbols, so number them by letter and repeats.
        symbols, kinds = pd.factorize(below.letters * (int(below.repeats.max(initial=0)) + 1) + below.repeats)
        if len(kinds) == len(symbols):
            return levels
        right = rng.random(len(kinds)) < 0.5
        on_right = right[symbols]
        pairs = np.flatnonzero(~on_right[:-1] & on_right[1:])  # two pairs never share a symbol
        alone = np.ones(len(symbols), bool)
        alone[pairs + 1] = False
        keys = symbols.astype(np.int64)
        keys[pairs] = len(kinds) * (1 + keys[pairs]) + keys[pairs + 1]
        letters, _ = pd.factorize(keys[alone])
        levels.append(_blocks(letters.astype(np.int64), np.append(below.starts[:-1][alone], below.starts[-1])))


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For how many words the text goes on alike from the places ``a`` and ``b``.

    On each level, both places pass what lies before the next letter of the level above,
    until the letters differ.  Then they go down again and pass on each level what is
    still alike.  Either way takes a few steps a level, however long the agreement is.
    """
    a, b, start = a.copy(), b.copy(), a
    height, end = np.zeros(len(a), np.int64), levels[0].starts[-1]

    def letter(level: Level, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block that holds each place, and whether a letter starts there."""
        block = np.searchsorted(level.starts, places, "right") - 1
        return block, (places - level.starts[block]) % level.sizes[block] == 0

    def passed(level: Level, at: np.ndarray) -> np.ndarray:
        """Let the places numbered ``at`` pass the letters that agree; return those that moved."""
        at = at[(a[at] < end) & (b[at] < end)]
        (i, i_starts), (j, j_starts) = letter(level, a[at]), letter(level, b[at])
        alike = (level.letters[i] == level.letters[j]) & i_starts & j_starts
        at, i, j = at[alike], i[alike], j[alike]
        forward = np.minimum(level.starts[i + 1] - a[at], level.starts[j + 1] - b[at])
        a[at] += forward
        b[at] += forward
        return at

    climbing = np.arange(len(a))
    for n, (level, above) in enumerate(zip(levels, levels[1:]), 1):
        moving = climbing[(a[climbing] < end) & (b[climbing] < end)]
        ready = []
        while len(moving):
            aligned = letter(above, a[moving])[1] & letter(above, b[moving])[1]
            ready.append(moving[aligned])
            moving = passed(level, moving[~aligned])
            moving = moving[(a[moving] < end) & (b[moving] < end)]
        climbing = np.concatenate(ready) if ready else moving
        height[climbing] = n
    for n in range(len(levels) - 1, -1, -1):
        moving = np.flatnonzero(height >= n)
        while len(moving):
            moving = passed(levels[n], moving)
    return a - start


def word_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs in ``words``, given as numbers: rows of start, end and smallest period, in this order.

    ``words`` may hold several texts with a number of its own after each; ``longest`` is then the longest text.
    """
    places, periods = [], []
    for period in range(1, (len(words) if longest is None else longest) // PERIODS + 1):
        grid = max(LEAST, PERIODS * period) - period - 1  # one place, and the next, lie where the run comes back
        first, second = slice(0, len(words) - period - 1, grid), slice(1, len(words) - period, grid)
        again, next_again = slice(period, len(words) - 1, grid), slice(period + 1, len(words), grid)
        found = np.flatnonzero((words[first] == words[again]) & (words[second] == words[next_again])) * grid
        places.append(found)
        periods.append(np.full(len(found), period))
    if not sum(map(len, places)):
        return np.zeros((0, 3), np.int64)
    at, period = np.concatenate(places), np.concatenate(periods)
    levels = recompress(words)
    end = at + period + agreement(levels, at, at + period)
    back = agreement([level.reversed() for level in levels], len(words) - at, len(words) - at - period)
    runs = np.column_stack((at - back, end, period))
    runs = np.unique(runs[end - at + back >= np.maximum(LEAST, PERIODS * period)], axis=0)
    return runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(1)))] if len(runs) else runs


def _described(words: list[list[bytes]], numbers: dict[bytes, int]) -> list[tuple[list[dict], bytes]]:
    """The runs of each text, and its words without what the runs repeat."""
    sizes = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(sizes) - sizes
    joined = np.full(int(sizes.sum()), -1, np.int64)
    for start, text in zip(starts, words):
        joined[start:start + len(text)] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
    joined[starts + sizes - 1] = len(numbers) + np.arange(len(words))
    runs = word_runs(joined, int(sizes.max()) - 1)
    described, of = [([], b" ".join(text)) for text in words], np.searchsorted(starts, runs[:, 0], "right") - 1
    for k in np.unique(of):
        own = runs[of == k] - [starts[k], starts[k], 0]
        dropped = np.zeros(len(words[k]) + 1, np.int64)
        np.add.at(dropped, own[:, 0] + own[:, 2], 1)
        np.add.at(dropped, own[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
        described[k] = ([{"start": a, "length": b - a, "period": p} for a, b, p in own.tolist()], b" ".join(words[k][n] for n in kept))
    return described


class WordNumbers(dict):
    """Numbers words as they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs of words in each text: one row for each row of ``docs``, which needs ``doc_id`` and ``text``.

    Returns ``doc_id``; ``runs``, an array of ``start`` (a word number from 0), ``length`` and
    ``period``, by start, then period; and ``collapsed``, the words joined by single spaces,
    without those that lie in a run after its first period.

    A run has at least ``LEAST`` words and ``PERIODS`` times its smallest period, and no
    neighbour that would extend it.  Words are runs of anything but ASCII white space, and
    case counts.  Null and empty texts have no runs and collapse to an empty text.  Other
    columns are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, numbers = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])), WordNumbers()
        for batch in batches:
            waiting, size, first = [], 0, 0
            for n, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist(), 1):
                waiting.append((text or b"").split())
                size += len(waiting[-1])
                if size >= WORDS_TOGETHER or n == batch.num_rows:
                    if len(numbers) > REMEMBERED_WORDS:
                        numbers.clear()
                    runs, collapsed = zip(*_described(waiting, numbers))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n - first), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                                     names=["doc_id", "runs", "collapsed"])
                    waiting, size, first = [], 0, n

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
