"""Credentials in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments to names like ``password``, access keys and long
hexadecimal strings.  The random field adds what they miss.  It tags tokens as the
beginning of a secret, its inside or outside, judging each by its shape, the words
before it and the file it stands in, and the tags by how they follow each other; the
best sequence is found by the Viterbi algorithm.  It is trained on a bounded sample of
documents, tagged by the patterns.

Only tokens near a digit, a name of secrets, or a long or mixed-case token are tagged.
Secrets are or have one of these, and most other text is thus never cut into tokens.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.sources.files import read_table

#: Patterns in the order in which spans with the same start are listed: kind, expression, group that
#: holds the secret, and its least length.
PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
MODEL_KIND = "model"
_KINDS = [kind for kind, *_ in PATTERNS] + [MODEL_KIND]
#: Most documents that the random field is trained on, and most sequences of tokens in them.
SAMPLE_DOCUMENTS, SAMPLE_SEQUENCES = 40_000, 2_000

_NAMED = r"pass(?:w|phrase|code)|pwd|secret|token|api_?key|credential|private|bearer|auth"
_NAMES = re.compile(_NAMED, re.I | re.ASCII)
_TOKEN = re.compile(r"[A-Za-z0-9+/_.-]+|[^\sA-Za-z0-9+/_.-]")
_DIGITS = re.compile(r"[0-9]+")
#: Where a secret may be: digits, a capital after a small letter, names of secrets, and long tokens.
_SIGNS = re.compile(rf"[0-9]+|[a-z][A-Z]|(?ai:{_NAMED})|(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{{16,}}")
_MIXED = re.compile(r"[a-z][A-Z]")
_REACH, _EDGE = 48, 400
OUTSIDE, BEGIN, INSIDE = range(3)
N_FEATURES = 20
#: Tokens in a sequence for training; longer ones are cut.
TRAINING_LENGTH = 40


def pattern_spans(text: str) -> list[tuple[int, int, str, int, int]]:
    """Matches as ``start, end, kind`` with start and end of the secret itself."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), m.end(), kind, m.start(group), m.end(group)))
    return found


def token_sequences(text: str) -> list[list[tuple[int, int, str]]]:
    """Tokens around each sign of a secret as ``start, end, token``; signs close to each other share a sequence."""
    ranges: list[list[int]] = []
    for m in _SIGNS.finditer(text):
        if ranges and m.end() <= ranges[-1][1]:
            continue
        start = max(0, m.start() - _REACH)
        start = max(text.rfind(" ", max(0, start - _EDGE), start), text.rfind("\n", max(0, start - _EDGE), start)) + 1 or start
        end = text.find(" ", m.end() + _REACH // 2, m.end() + _EDGE)
        end = len(text) if end < 0 and len(text) <= m.end() + _EDGE else end if end >= 0 else m.end() + _EDGE
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return [[(m.start(), m.end(), m[0]) for m in _TOKEN.finditer(text, a, b)] for a, b in ranges]


@lru_cache(1 << 16)
def _shape(t: str) -> int:
    """What can be told from a token alone, as bits: 13 features, then whether it assigns, quotes or names secrets."""
    digit, lower, upper, size = _DIGITS.search(t) is not None, t.lower() != t, t.upper() != t, len(t)
    told = (True, size >= 8, size >= 16, size >= 32, digit, digit and lower, digit and upper, digit and lower and upper,
            t.isdigit(), "." in t or "-" in t, t.startswith("AKIA"), len(set(t)) >= 10, size >= 12 and _MIXED.search(t) is not None,
            t in ("=", ":"), t in ("'", '"'), _NAMES.search(t) is not None)
    return sum(1 << n for n, yes in enumerate(told) if yes)


def token_features(tokens: list[str], named: bool, dense: bool) -> np.ndarray:
    """A row of features for each token; ``named`` and ``dense`` say whether the file names secrets and is full of digits."""
    bits = np.fromiter(map(_shape, tokens), np.int64, len(tokens))
    told = (bits[:, None] >> np.arange(16) & 1).astype(bool)
    before = np.concatenate((np.zeros((1, 16), bool), told))[:-1]
    places = np.arange(len(tokens))
    near = places - np.maximum.accumulate(np.where(before[:, 15], places, -9)) <= 3  # a name is at most four tokens back
    long, digit = told[:, 1], told[:, 4]
    more = (before[:, 13], before[:, 14], near, near & digit & long, digit & long & named, np.full(len(tokens), dense),
            near & long & (before[:, 13] | before[:, 14]))
    return np.column_stack((told[:, :13], *more)).astype(np.float32)


class SecretTagger:
    """A linear-chain conditional random field over three tags."""

    def __init__(self):
        self.weights = np.zeros((N_FEATURES, 3))
        self.follow = np.zeros((3, 3))
        self.weights[0, OUTSIDE] = 4.0

    def _follow(self) -> np.ndarray:
        follow = self.follow.copy()
        follow[OUTSIDE, INSIDE] = -1e4  # an inside tag needs a beginning
        return follow

    def fit(self, sequences: list[np.ndarray], tags: list[np.ndarray], steps: int = 100, rate: float = 0.15) -> SecretTagger:
        """Maximise the likelihood of ``tags`` by gradient steps (Adam), from forward and backward sums."""
        if not sequences:
            return self
        n, longest = len(sequences), max(map(len, sequences))
        x, y, live = np.zeros((n, longest, N_FEATURES)), np.zeros((n, longest), int), np.zeros((n, longest), bool)
        for k, (s, t) in enumerate(zip(sequences, tags)):
            x[k, :len(s)], y[k, :len(s)], live[k, :len(s)] = s, t, True
        seen = np.eye(3)[y] * live[..., None]
        pairs = np.einsum("nti,ntj->ij", seen[:, :-1], seen[:, 1:])
        params = [self.weights, self.follow]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
        add = np.logaddexp.reduce
        for step in range(1, steps + 1):
            score, follow = x @ self.weights, self._follow()
            score[:, 0, INSIDE] = -1e4
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, longest):
                ahead[:, t] = np.where(live[:, t, None], add(ahead[:, t - 1, :, None] + follow, axis=1) + score[:, t], ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                back[:, t] = np.where(live[:, t + 1, None], add(follow + (score[:, t + 1] + back[:, t + 1])[:, None], axis=2), 0)
            total = add(ahead[:, -1], axis=1)[:, None, None]
            chance = np.exp(np.minimum(ahead + back - total, 0)) * live[..., None]
            both = np.exp(np.minimum(ahead[:, :-1, :, None] + follow + (score + back)[:, 1:, None] - total[..., None], 0))
            gradients = [np.einsum("ntf,nti->fi", x, seen - chance) / n - 1e-3 * self.weights,
                         (pairs - (both * live[:, 1:, None, None]).sum((0, 1))) / n - 1e-3 * self.follow]
            for p, g, m in zip(params, gradients, moments):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.99 * m[1] + 0.01 * g * g
                p += rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-6)
        return self

    def best_tags(self, features: np.ndarray) -> list[int]:
        """The likeliest tags of one sequence."""
        score, follow = features @ self.weights, self._follow()
        if (score.argmax(1) == OUTSIDE).all() and (score[:, OUTSIDE] - score[:, BEGIN] > 2 * np.abs(self.follow).max()).all():
            return [OUTSIDE] * len(score)  # no tag can gain as much from its neighbours
        best, origin = score[0].copy(), np.zeros(score.shape, int)
        best[INSIDE] = -1e4
        for t in range(1, len(score)):
            options = best[:, None] + follow
            origin[t] = options.argmax(0)
            best = options.max(0) + score[t]
        tags = [int(best.argmax())]
        for t in range(len(score) - 1, 0, -1):
            tags.append(int(origin[t][tags[-1]]))
        return tags[::-1]


def _file_features(text: str) -> tuple[bool, bool]:
    return _NAMES.search(text) is not None, sum(m.end() - m.start() for m in _DIGITS.finditer(text)) > len(text) / 20


def train_tagger(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, sequences: int = SAMPLE_SEQUENCES) -> SecretTagger:
    """Train on at most so many ``documents`` and token ``sequences``, tagged by the patterns; ids decide which."""
    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                known, of_file = [(a, b) for *_, a, b in pattern_spans(text)], _file_features(text)
                for tokens in token_sequences(text):
                    for first in range(0, len(tokens), TRAINING_LENGTH):
                        piece, tags, last = tokens[first:first + TRAINING_LENGTH], [], None
                        for start, end, _ in piece:
                            span = next(((a, b) for a, b in known if a <= start and end <= b), None) if known else None
                            tags.append(OUTSIDE if span is None else INSIDE if span == last else BEGIN)
                            last = span
                        context = [t for *_, t in tokens[max(0, first - 4):first]]  # as far back as features look
                        rows.append((doc_id, piece[0][0], context + [t for *_, t in piece], *of_file, bytes(tags)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.bool_(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["doc_id", "at", "tokens", "named", "dense", "tags"]
    chosen = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    rows = (docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"), "left_semi")
            .mapInArrow(tagged, "doc_id long, at long, tokens array<string>, named boolean, dense boolean, tags binary")
            .orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at", "tokens").limit(sequences).toArrow().to_pylist())
    return SecretTagger().fit([token_features(r["tokens"], r["named"], r["dense"])[-len(r["tags"]):] for r in rows],
                              [np.frombuffer(r["tags"], np.uint8) for r in rows])


def secret_spans(text: str, tagger: SecretTagger) -> list[tuple[int, int, str]]:
    """Spans of all kinds by start, then kind; the model's only where no pattern found a secret."""
    base = pattern_spans(text)
    spans = [(start, end, kind) for start, end, kind, _, _ in base]
    of_file = None
    for tokens in token_sequences(text):
        of_file = of_file or _file_features(text)
        tags = tagger.best_tags(token_features([t for *_, t in tokens], *of_file)) if tokens else []
        n = 0
        while n < len(tags):
            last = n + 1
            if tags[n] == BEGIN:
                while last < len(tags) and tags[last] == INSIDE:
                    last += 1
                start, end = tokens[n][0], tokens[last - 1][1]
                if not any(a < end and start < b for a, b, *_ in base):
                    spans.append((start, end, MODEL_KIND))
            n = last
    return sorted(spans, key=lambda s: (s[0], _KINDS.index(s[2])))


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``doc_id`` and the secrets of each document: an array of ``start, end, kind``.

    Positions are code points, ends exclusive.  A null text has none.  Every row gives
    one row, also those with equal ids; other columns are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in secret_spans(text or "", tagger)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, secrets array<struct<start: long, end: long, kind: string>>")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by pattern, the spans, and a digest of the patterns' spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, train_tagger(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != MODEL_KIND)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
