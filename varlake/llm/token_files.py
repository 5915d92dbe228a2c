"""Token ids as ORC files, ordered by document.

Every document's ids are one row. ORC stores integers run-length encoded, in stripes that tasks read
side by side; row indexes and a Bloom filter on the document key let a reader skip all stripes but
those that can hold a document. Files follow one another in key order, so their concatenation is the
corpus as one long sequence, and each row knows where in its file that document starts.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.llm.bpe import load_tokenizer
from varlake.sources.scratch import materialize

STRIPE_BYTES = 64 << 20
INDEX_STRIDE = 1_000
REMEMBERED_WORDS = 300_000
_SPACES = "\t-\r \x85\xa0  -     　"
_CUT = re.compile(f" (?=[^{_SPACES}])")
_AMID_SPACES = re.compile(f" (?![^{_SPACES}])(?<=[{_SPACES}] )")


def _words(text: str) -> list[str]:
    """``text`` cut at spaces, but never within white space that the tokenizer may keep together."""
    return _CUT.split(text) if _AMID_SPACES.search(text) else text.split(" ")  # the latter is faster


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer splits a text before it merges bytes, and always does so before a space that has
    no white space on one of its sides. A word with that space therefore has the same ids wherever it
    stands. Tables hold such words without their space.
    """

    def __init__(self, model: str, memory: int = REMEMBERED_WORDS):
        self.tokenizer = load_tokenizer(model)
        self.memory = memory
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words that aren't used again go with the next change of tables
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how byte-level tokens write a space

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it. They are encoded as one text, in which every
        word begins at a token that begins with a space."""
        joined = self._encode([" " + " ".join(words)])[0]
        starts = (np.flatnonzero(self.spaced[np.frombuffer(joined, dtype=np.int32)]) * 4).tolist()
        if len(starts) != len(words) or starts[0]:  # words that hold spaces
            return self._encode([" " + w for w in words])
        return [joined[a:b] for a, b in zip(starts, [*starts[1:], len(joined)])]

    def _learn(self, words: set[str]) -> None:
        known = words & self.older.keys()
        self.ids.update((w, self.older[w]) for w in known)
        new = list(words - known)
        for k in range(0, len(new), 500):  # bounds what the tokenizer's own results take
            part = new[k : k + 500]
            self.ids.update(zip(part, self._encode_words(part)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as native 32-bit integers."""
        if len(self.ids) > self.memory:
            self.ids, self.older = {}, self.ids
        pieces = [_words(t) for t in texts]
        openings = self._encode([p.pop(0) for p in pieces])
        self._learn({w for w in set().union(*pieces) if w not in self.ids})
        return [first + b"".join(map(self.ids.__getitem__, p)) for first, p in zip(openings, pieces)]


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    """The encoder of this Python worker, which goes on from task to task with the words it has met."""
    return WordEncoder(model)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encodes ``text`` with the tokenizer file ``tokenizer``, adds ``end_id`` to every document and
    writes ``key``, ``file`` (its number in key order), ``start`` (ids before it in that file),
    ``length`` and ``ids`` as ORC under ``path``, in ascending key order; NULL keys come first.

    NULL counts as the empty text. Repeated rows are written as often as they come.
    """
    model = Path(tokenizer).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<i4").tobytes()
    ordered = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("file", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, number = _encoder(model), 0, TaskContext.get().partitionId()
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                found = [x + end for x in encoder.encode([t.as_py() or "" for t in rows.column(1)])]
                bounds = np.cumsum([0, *(len(x) // 4 for x in found)])
                ids = pa.ListArray.from_arrays(bounds.astype(np.int32), np.frombuffer(b"".join(found), dtype="<i4"))
                files = pa.array(np.full(len(found), number, dtype=np.int32))
                columns = [rows.column(0), files, pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), ids]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                start += int(bounds[-1])

    writer = ordered.mapInArrow(run, schema).withColumnRenamed("key", key).write
    options = {"orc.create.index": "true", "orc.row.index.stride": INDEX_STRIDE, "orc.stripe.size": STRIPE_BYTES, "orc.bloom.filter.columns": key}
    writer.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before it, in all files) and ``ids``, from files of :func:`write_token_files`."""
    rows = spark.read.orc(path)
    lengths = materialize(spark, rows.groupBy("file").agg(F.max(F.col("start") + F.col("length")).alias("n")), "lengths")
    # one row per file
    before = lengths.select("file", F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(before, "file").select(key, (F.col("start") + F.col("before")).alias("start"), "ids")


def with_checksums(rows: DataFrame, ids: str = "ids", into: str = "ids_crc32") -> DataFrame:
    """``rows`` without ``ids`` but with their number ``n_tokens`` and the unsigned CRC-32 of the ids
    as little-endian 32-bit integers."""
    others = [c for c in rows.columns if c != ids]
    schema = T.StructType([*(rows.schema[c] for c in others), T.StructField("n_tokens", T.LongType()), T.StructField(into, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others))
            bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())], names=schema.names)

    return rows.select(*others, ids).mapInArrow(run, schema)
