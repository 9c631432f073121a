"""Toxic documents, and the sentences that make them so.

Labels exist for documents only, so this is multiple-instance learning: a sentence
scores the logistic function of its words' weights, and a document is toxic when at
least one sentence is, by noisy-or:

    P(document) = 1 - product over sentences of (1 - P(sentence))

The weights are fitted so that these document scores match the labels; the sentence
scores then tell where the trouble is.

Every sentence has some small score, and in a long text these would add up.  So a text is
judged by the sentences that are toxic by themselves; without any, by the worst one.  A
text put together from harmless ones is thus harmless, however long it is.  No weight is negative, as harmless words don't
excuse others.  Besides whole words, their first four and five letters have weights,
which reach inflected forms not seen before.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from plover.session import new_run_dir
from plover.sources.files import read_table

#: Features are hashed to this many weights.
WEIGHTS = 1 << 20
#: Most labelled documents that the weights are fitted on.
SAMPLE = 10_000
REMEMBERED_WORDS = 1_000_000
ENCODED = "toxic int, features array<int>, sentences array<int>, n_sentences int"
_EDGES = ".,;:!?\"'()[]{}*#$%&|"
_BREAK = re.compile(r"\n")


def word_features(word: str) -> list[int]:
    """Weight numbers of a word: itself and its first letters, or none for mere punctuation."""
    word = word.strip(_EDGES)
    return [zlib.crc32(x.encode()) % WEIGHTS for x in (word, f"4{word[:4]}", f"5{word[:5]}")] if word else []


def split_words(text: str) -> list[str]:
    """Lower-case words; a line break becomes a word ``.``, as it ends a sentence."""
    return _BREAK.sub(" . ", text.lower()).split()


def ends_sentence(word: str) -> bool:
    return word[-1] in ".!?"


class WordTable(dict):
    """Numbers words as they first come, with their weight and whether they end a sentence."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.table, self.weight, self.ends = weights, [], []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self.weight)
        self.weight.append(float(sum(self.table[i] for i in word_features(word))))
        self.ends.append(ends_sentence(word))
        return n


@dataclass
class ToxicityModel:
    """Weights of features and the score, as a logit, of a sentence without any."""
    weights: np.ndarray
    bias: float

    def sentence_scores(self, text: str, words: WordTable) -> tuple[np.ndarray, np.ndarray]:
        """Score of each sentence, and the number of its first word (counted as by :func:`split_words`)."""
        found = split_words(text)
        if not found:
            return np.zeros(0), np.zeros(0, int)
        if len(words) > REMEMBERED_WORDS:
            words.clear()
            words.weight.clear()
            words.ends.clear()
        ids = list(map(words.__getitem__, found))
        weight = np.fromiter(map(words.weight.__getitem__, ids), float, len(ids))
        ends = np.fromiter(map(words.ends.__getitem__, ids), bool, len(ids))
        starts = np.flatnonzero(np.concatenate(([True], ends[:-1])))
        return 1 / (1 + np.exp(-np.clip(self.bias + np.add.reduceat(weight, starts), -30, 30))), starts


def document_score(sentences: np.ndarray) -> float:
    """Noisy-or of the sentence scores from 0.5 on, or else the highest score; 0 without sentences."""
    toxic = sentences[sentences >= 0.5]
    return float(-np.expm1(np.log1p(-toxic).sum())) if len(toxic) else float(sentences.max(initial=0.0))


def _encode(docs: DataFrame) -> DataFrame:
    """Labelled documents as features, the sentence of each feature, and the number of sentences."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                features, sentences, sentence = [], [], 0
                for word in split_words(text):
                    own = seen.get(word)
                    if own is None:
                        own = seen[word] = word_features(word)
                    features += own
                    sentences += [sentence] * len(own)
                    sentence += ends_sentence(word)
                rows.append((np.array(features, np.int32), np.array(sentences, np.int32), sentence + 1))
            if rows:
                kinds = (pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                                 names=["toxic", "features", "sentences", "n_sentences"])

    return docs.select("toxic", "text").mapInArrow(encode, ENCODED)


def _only(encoded: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``encoded`` without features that ``wanted``, a mark for each weight, leaves out."""
    marks = encoded.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.unpackbits(marks.value).astype(bool)
        for batch in batches:
            rows = []
            for features, sentences in zip(batch.column(1), batch.column(2)):
                features = features.values.to_numpy(zero_copy_only=False)
                rows.append((features[kept[features]], sentences.values.to_numpy(zero_copy_only=False)[kept[features]]))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.list_(pa.int32())) for c in zip(*rows)), batch.column(3)],
                                                 names=batch.schema.names)

    return encoded.mapInArrow(cut, ENCODED)


def fit_weights(labels: np.ndarray, features: list[np.ndarray], sentences: list[np.ndarray], n_sentences: np.ndarray,
                steps: int = 150, rate: float = 0.2, decay: float = 1e-5) -> ToxicityModel:
    """Fit document scores to ``labels`` by gradient descent (Adam) on the log-likelihood.

    ``features`` and ``sentences`` hold for each document the weight number and the
    sentence of each feature, ``n_sentences`` how many sentences it has.
    """
    model = ToxicityModel(np.zeros(WEIGHTS, np.float32), -7.0)
    if not len(labels) or labels.min() == labels.max() or not sum(map(len, features)):
        return model
    offset, of = int(n_sentences.sum()), np.repeat(np.arange(len(labels)), n_sentences)
    row = np.concatenate([s + first for s, first in zip(sentences, np.cumsum(n_sentences) - n_sentences)])
    used, column = np.unique(np.concatenate(features), return_inverse=True)
    w, moment, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    w[-1] = model.bias
    for step in range(1, steps + 1):
        z = np.clip(np.bincount(row, w[column], offset) + w[-1], -30, 30)
        p = 1 / (1 + np.exp(-z))
        none = np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels))  # log of the chance that no sentence is toxic
        toxic = np.maximum(-np.expm1(none), 1e-9)
        # d log-likelihood / d z: p * P(none) / P(toxic) in toxic documents, -p in others
        slope = p * np.where(labels[of] == 1, (np.exp(none) / toxic)[of], -1.0)
        gradient = np.append(np.bincount(column, slope[row], len(used)), slope.sum()) / len(labels) - decay * np.append(w[:-1], 0)
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        w += rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        w[:-1] = np.maximum(w[:-1], 0)
    # Scores judge a document by its worst sentence first, so the base is set to where these fit the labels best.
    worst = np.maximum.reduceat(np.bincount(row, w[column], offset), np.cumsum(n_sentences) - n_sentences) + w[-1]
    side = np.where(labels == 1, 1, -1)
    shift = min(np.linspace(-3, 3, 61), key=lambda s: (np.logaddexp(0, -side * (worst + s)).sum(), abs(s)))
    model.weights[used] = w[:-1]
    model.bias = float(w[-1] + shift)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, work_dir: str, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on at most ``sample`` documents of ``docs`` that ``labels`` marks.

    Which ones depends on their ids only.  Labels other than 0 and 1 are left out, as
    are documents without text.  Without labels of both kinds every sentence scores
    near 0.

    Weights stay at 0 for features of fewer than three documents, and for those that are
    not at least twice as common in toxic documents as in all.  These are most, and are
    sorted out before the rest of the sample goes to the driver, which fits the weights.
    """
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    (_encode(docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id")))
     .write.parquet(f"{work_dir}/sample"))
    encoded = docs.sparkSession.read.schema(ENCODED).parquet(f"{work_dir}/sample")
    share = encoded.agg(F.avg("toxic")).first()[0] or 0.0
    counts = (encoded.select("toxic", F.explode(F.array_distinct("features")).alias("feature"))
              .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")))
    wanted = np.zeros(WEIGHTS, bool)
    wanted[[r["feature"] for r in counts.where((F.col("n") >= 3) & (F.col("toxic") >= 2 * share * F.col("n"))).select("feature").collect()]] = True
    rows = _only(encoded, wanted).toArrow()
    features, sentences = ([x.values.to_numpy(zero_copy_only=False) for x in rows[c]] for c in ("features", "sentences"))
    return fit_weights(rows["toxic"].to_numpy(), features, sentences, rows["n_sentences"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1) and ``worst_sentence``, replacing such columns.

    ``worst_sentence`` is the text of the sentence with the highest score, in lower case
    with single spaces, if that score is 0.5 or more.  Null and empty texts score 0.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)  # 4 MB at any size of the corpus
    bias = model.bias
    rest = docs.drop("score", "worst_sentence")
    at = rest.columns.index("text")
    schema = StructType([*rest.schema.fields, StructField("score", DoubleType()), StructField("worst_sentence", StringType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(weights.value, bias)
        words = WordTable(fitted.weights)
        for batch in batches:
            scores, worst = [], []
            for text in batch.column(at).to_pylist():
                p, starts = fitted.sentence_scores(text or "", words)
                scores.append(document_score(p))
                top = int(p.argmax()) if len(p) else 0
                if len(p) and p[top] >= 0.5:
                    worst.append(" ".join(split_words(text)[starts[top]:starts[top + 1] if top + 1 < len(starts) else None]))
                else:
                    worst.append(None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(worst, pa.string())],
                                             names=[*batch.schema.names, "score", "worst_sentence"])

    return rest.mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: the CRC-32 of its id divides by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def documents_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model fitted on labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return train_toxicity(read_table(spark, tables_dir, "documents"), labels, new_run_dir(spark, "toxicity"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity; every fifth is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, documents_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "worst_sentence")
