"""Tokenised documents in length-delimited binary record files.

A record file is a row of frames, each holding one document:

====================  =======================================================
8 bytes               length of the payload, little-endian
4 bytes               masked CRC-32 of those 8 bytes
payload               whether the document id is null (1 byte), the document id
                      (8 bytes), bytes per token id (1 byte), token ids
4 bytes               masked CRC-32 of the payload
====================  =======================================================

Checksums are masked (rotated and shifted by a constant), so that the checksum of
data that itself contains checksums stays meaningful.  Token ids take two bytes
when the vocabulary fits in them, else four.

Beside the files lies ``index``, a Parquet table with a row per document: file,
byte offset, length and token counts.  It lets a reader fetch documents in any
order.  Tasks write under names of their own, and only the index, which Spark
commits, says which files count.  A task that is lost and run again thus leaves at
most an unused file behind.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.session import new_run_dir
from plover.sources.files import read_table

#: Words whose ids a Python worker remembers; beyond it the worker starts afresh.
REMEMBERED_WORDS = 1_000_000

INDEX_SCHEMA = "file string, shard int, doc_id long, offset long, length long, n_tokens long, tokens_before long"
#: Layout of what a payload holds before the token ids.
_DOCUMENT = "<?qB"


def masked_crc(data: bytes) -> int:
    """CRC-32 of ``data``, rotated right by 15 bits and shifted by a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    """``payload`` with its length and checksums."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframed(frame: bytes) -> bytes | None:
    """The payload of a frame; None if its length or a checksum doesn't fit."""
    payload = frame[12:-4]
    return payload if len(frame) >= 16 and framed(payload) == frame else None


class TextEncoder(dict):
    """Token ids of texts as little-endian 32-bit integers, remembering words.

    With a tokenizer that treats words apart from each other and drops white
    space, a text's ids are its words' ids in a row, and most words come again and
    again.  Whether that holds is tried on a sample sentence; for any other
    tokenizer, and for texts that may hold special tokens, whole texts are encoded.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        sample = "Trying  two\nWords, then three-four (don't) stop."
        self.by_word = self.whole(sample) == b"".join(map(self.whole, sample.lower().split()))
        self.by_letters = self.by_word and all(self.letters(x) == self.whole(x) for x in ("trying", "a", "unbelievably"))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def letters(self, word: str) -> bytes:
        return np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if self.by_letters and word.isalpha():
            ids = self.letters(word.decode())
        elif word[:-1].isalpha() and word[-1:] in (b".", b","):
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.whole(word.decode())
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if not self.by_word or b"<" in text:
            return self.whole(text.decode())
        return b"".join(map(self.__getitem__, text.lower().split()))


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    if tokenizer_file not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def write_records(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into record files under ``path``; return the index.

    Records come in ascending ``doc_id`` order (nulls first, equal ids by text),
    within a file and from file to file.  Every document ends with ``end_id``; a
    null text counts as empty.  Other columns are left out.  An empty table gives an
    empty index.
    """
    folder = f"{path.rstrip('/')}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, end = encoder(tokenizer_file), struct.pack("<I", end_id)
        width = enc.width if end_id < 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        name = f"{folder}/part-{shard:05d}-{uuid.uuid4().hex}.rec"
        out, offset, before = None, 0, 0
        for batch in batches:
            if out is None and batch.num_rows:
                store, inner = fs.FileSystem.from_uri(name)
                store.create_dir(inner.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(inner)
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                ids = enc.encode(text) + end
                stored = ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
                frame = framed(struct.pack(_DOCUMENT, doc_id is None, doc_id or 0, width) + stored)
                out.write(frame)
                rows.append((doc_id, offset, len(frame), len(ids) // 4, before))
                offset, before = offset + len(frame), before + len(ids) // 4
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(rows)), pa.array([shard] * len(rows), pa.int32()), *columns],
                    names=["file", "shard", "doc_id", "offset", "length", "n_tokens", "tokens_before"])
        if out is not None:
            out.close()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, INDEX_SCHEMA)
     .write.parquet(f"{path.rstrip('/')}/index"))
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of the record files under ``path``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path.rstrip('/')}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The documents that ``index`` rows point at, in whatever order those rows come.

    Adds ``ids``, the token ids as little-endian 32-bit integers.  A length or
    checksum that doesn't fit raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch, found = whole.slice(start, 1000), []
                for file, doc_id, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "doc_id", "offset", "length"))):
                    if file != name:
                        store, inner = fs.FileSystem.from_uri(file)
                        name, source = file, store.open_input_file(inner)
                    source.seek(offset)
                    payload = unframed(source.read(length))
                    if payload is None:
                        raise ValueError(f"damaged record at byte {offset} of {file}")
                    missing, stored_id, width = struct.unpack_from(_DOCUMENT, payload)
                    if (None if missing else stored_id) != doc_id:
                        raise ValueError(f"the index of {file} names another document at byte {offset}")
                    found.append(np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_DOCUMENT)).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "ids"])

    return index.mapInArrow(read, f"{INDEX_SCHEMA}, ids binary")


def token_digest(index: DataFrame) -> DataFrame:
    """Per document, read from its record: place in the corpus, token count and CRC-32 of the ids.

    ``start`` counts the tokens of all documents before it.  Tokens before a file are
    summed over files, so no task sees all documents.
    """
    shards = (index.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(
                  Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (read_records(index)
            .select("doc_id", "shard", "tokens_before", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.crc32("ids").alias("ids_crc32"))
            .join(shards.select("shard", "_start"), "shard")
            .select("doc_id", (F.col("_start") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32"))


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and describe each."""
    index = write_records(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "token-records"), default_tokenizer())
    return token_digest(index)
