"""BPE encoding that encodes shared passages once.

Texts are cut into chunks where a rolling hash of the last bytes says so. The cuts depend only on
the text around them, so a passage that many documents share falls into the same chunks in each.
Every Python worker keeps the ids of the chunks it has met and encodes only new ones. Documents that
open alike, as copies do, are sent to the same task; Spark splits tasks that get too many.

A cut could change the result if the tokenizer looks across it. So each join of two chunks is
checked: the words on both sides are encoded apart and together. Where that differs the two chunks
become one, are encoded again, and the new chunk's joins are checked in turn, until all agree.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

CHUNK_WORDS = 256
"""Words in a chunk, on average; a power of two."""
HASHED_BYTES = 16
"""Bytes before a cut that decide on it."""
OPENING_CHARS = 100
"""Characters by which documents are brought together."""
MEMORY_CHARS = 32_000_000
"""Text of remembered chunks per task, after which it starts afresh."""

_CODES = np.random.default_rng(7).integers(0, 2**62, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FIRST_WORD = re.compile(rb"\s*\S*")


def _last_word(text: bytes) -> bytes:
    """The last word of ``text`` with the white space around it."""
    before = text.rstrip().rsplit(None, 1)
    return text[len(before[0]) :] if len(before) == 2 else text


def chunks(text: bytes, mean_words: int = CHUNK_WORDS) -> list[bytes]:
    """``text`` in pieces, cut before white space where the hash of the preceding bytes is a
    multiple of ``mean_words``."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= HASHED_BYTES:
        return [text] if text else []
    sums = np.cumsum(_CODES[data])
    space = _SPACE[data]
    starts = np.flatnonzero(space[HASHED_BYTES + 1 :] & ~space[HASHED_BYTES:-1]) + HASHED_BYTES + 1
    window = sums[starts - 1] - sums[starts - 1 - HASHED_BYTES]
    mixed = (window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    cuts = [0, *starts[mixed % np.uint64(mean_words) == 0].tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def load_tokenizer(model: str) -> Tokenizer:
    """A tokenizer from the content of its JSON file, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkEncoder:
    """Encodes texts with one tokenizer, reusing the ids of chunks met before."""

    def __init__(self, model: str, mean_words: int = CHUNK_WORDS, memory: int = MEMORY_CHARS):
        self.tokenizer = load_tokenizer(model)
        self.mean_words, self.memory, self.held = mean_words, memory, 0
        self.ids: dict[bytes, array] = {}
        self.joins: dict[tuple[bytes, bytes], bool] = {}

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def _learn(self, texts: list[list[bytes]]) -> None:
        new = list({c for pieces in texts for c in pieces if c not in self.ids})
        self.ids.update((c, array("i", ids)) for c, ids in zip(new, self._encode(new)))
        self.held += sum(map(len, new))

    def _check(self, texts: list[list[bytes]]) -> list[list[bytes]]:
        """Merges chunks at joins where encoding apart and together differ."""
        sides = [[(_last_word(a), _FIRST_WORD.match(b).group()) for a, b in zip(p, p[1:])] for p in texts]
        new = list({s for pairs in sides for s in pairs if s not in self.joins})
        texts_ = list({x for a, b in new for x in (a, b, a + b)})
        found = dict(zip(texts_, self._encode(texts_)))
        self.joins.update(((a, b), found[a] + found[b] == found[a + b]) for a, b in new)
        merged = []
        for pieces, pairs in zip(texts, sides):
            whole = pieces[:1]
            for piece, pair in zip(pieces[1:], pairs):
                if self.joins[pair]:
                    whole.append(piece)
                else:
                    whole[-1] += piece
            merged.append(whole)
        return merged

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text, exactly as the tokenizer gives them for the whole text."""
        if self.held > self.memory:
            self.ids, self.joins, self.held = {}, {}, 0
        pieces = [chunks(t, self.mean_words) for t in texts]
        while (merged := self._check(pieces)) != pieces:
            pieces = merged
        self._learn(pieces)
        return [np.frombuffer(b"".join([self.ids[c] for c in p]), dtype=np.int32) for p in pieces]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(model: str) -> ChunkEncoder:
    """The encoder of this Python worker, which goes on from task to task with the chunks it has met."""
    return ChunkEncoder(model)


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` without ``text`` but with its token ``ids`` (array of int) and the text ``decoded``
    from them. ``tokenizer`` is the path of a tokenizer's JSON file.

    A row comes back for each row given. NULL counts as the empty text, which has no ids.
    """
    model = Path(tokenizer).read_text(encoding="utf-8")  # travels with the job; executors need no copy
    others = [c for c in docs.columns if c not in (text, ids, decoded)]
    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                found = encoder.encode([t.as_py() or b"" for t in rows.column(len(others) + 1).cast(pa.binary())])
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
                yield pa.RecordBatch.from_arrays([*rows.columns[1:-1], lists, pa.array(encoder.decode(found), pa.string())], names=[*others, ids, decoded])

    rows = docs.select(F.xxhash64(F.substring(text, 1, OPENING_CHARS)).alias("opening"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others)], F.col(text).cast("string").alias("text"))
    return rows.hint("rebalance", "opening").mapInArrow(run, schema)
