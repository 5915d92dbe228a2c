"""Removal of long passages that repeat anywhere in a corpus.

A passage repeats if some window of 35 consecutive words also starts somewhere else, in another
document or the same one. Hashing and shuffling a window for every word would cost several times
the corpus, so anchors narrow the search first:

1. Short windows of 15 words are hashed only where the word's position, modulo 21, lies in a
   difference cover. For any two positions there is a shift below 21 that takes both into the cover,
   so two equal 35-word windows always have an equal anchor at the same distance from their starts.
2. Around anchors that occur twice, and only there, all 35-word windows are hashed. Those that
   occur twice are repeated, and every word they cover is removed.

Both steps shuffle hashes so that equal ones meet. Those that already repeat within a batch of
documents are settled there; only one notice of each goes on to meet the rest. A passage that a third
of all documents share is therefore a few rows per batch to its task, not one per document.

Texts that have exact copies need no search: each of their windows repeats. One copy still takes part,
for the sake of texts that share a part of it.

Words are runs of characters other than ASCII white space; they are compared as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from varlake.sources.scratch import materialize

WINDOW_WORDS = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
"""Residues modulo 21 whose differences take every value from 0 to 20."""
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

BATCH_DOCS = 2_000
"""Documents whose hashes are compared in memory before they are shuffled."""


def _anchor_starts(n_words: int) -> list[int]:
    """Cover positions at which an anchor fits, in a text long enough to hold a window."""
    if n_words < WINDOW_WORDS:
        return []
    last = n_words - ANCHOR_WORDS
    return [p for base in range(0, last + 1, PERIOD) for r in COVER if (p := base + r) <= last]


def _window_starts(anchors: Iterable[int], n_words: int) -> list[int]:
    """Starts of all windows that contain one of the anchors."""
    near = np.zeros(max(n_words - WINDOW_WORDS + 1, 0), dtype=bool)
    for p in anchors:
        near[max(p - PERIOD + 1, 0) : p + 1] = True
    return np.flatnonzero(near).tolist()


def _hashes(words: list[bytes], starts: list[int], size: int) -> np.ndarray:
    hashes = (xxh3_64_intdigest(b" ".join(words[p : p + size])) for p in starts)
    return np.fromiter(hashes, dtype="<u8", count=len(starts)).view("<i8")


def _settled(docs: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Rows ``hash``, ``doc``, ``start`` for the shuffle. A window that repeats among these has no hash
    any more, and a row with nothing but its hash gives notice of it."""
    _, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    notices = hashes[first[counts > 1]]
    nothing = np.zeros(len(notices), dtype=np.int64)
    columns = [
        pa.array(np.concatenate([hashes, notices]), mask=np.concatenate([repeated, nothing > 0])),
        pa.array(np.concatenate([docs, nothing]), mask=np.arange(len(docs) + len(notices)) >= len(docs)),
        pa.array(np.concatenate([starts, nothing.astype(np.int32)])),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["hash", "doc", "start"])


def _hashed(rows: DataFrame, anchors: bool) -> DataFrame:
    """Hashes of each text's anchors, or of the windows around its anchors ``starts``, as :func:`_settled` gives them.

    Takes ``doc``, ``text``, ``idle`` and, for windows, ``starts`` as the first columns; others may follow.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, BATCH_DOCS):
                part_rows = batch.slice(part, BATCH_DOCS)
                docs, starts, hashes = [], [], []
                found = part_rows.column(2 if anchors else 3)
                for doc, text, idle, near in zip(part_rows.column(0), part_rows.column(1).cast(pa.binary()), part_rows.column(2), found):
                    if idle.as_py():
                        continue
                    words = (text.as_py() or b"").split()
                    at = _anchor_starts(len(words)) if anchors else _window_starts(near.as_py(), len(words))
                    docs.append(np.full(len(at), doc.as_py(), dtype=np.int64))
                    starts.append(np.array(at, dtype=np.int32))
                    hashes.append(_hashes(words, at, ANCHOR_WORDS if anchors else WINDOW_WORDS))
                if docs:
                    yield _settled(np.concatenate(docs), np.concatenate(starts), np.concatenate(hashes))

    return rows.mapInArrow(run, "hash bigint, doc bigint, start int")


def _copies(digests: DataFrame) -> DataFrame:
    """``doc`` of all texts with exact copies, and whether it is ``idle``: all but one per text are.

    ``digests`` has ``doc`` and two 64-bit hashes of the text, ``d1`` and ``d2``."""
    leaders = digests.groupBy("d1", "d2").agg(F.min("doc").alias("leader"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(leaders, ["d1", "d2"]).select("doc", (F.col("doc") != F.col("leader")).alias("idle")).distinct()
    return materialize(digests.sparkSession, copies, "copies")


def _repeated_starts(hashed: DataFrame) -> DataFrame:
    """Per ``doc``, the ``starts`` whose hash occurs at least twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by hash, so those that repeat have an equal neighbour. The last row of a
        batch waits for the next one."""
        waiting, met = None, False
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([b for b in (waiting, batch) if b is not None])
            if not table.num_rows:
                continue
            hashes = table["hash"].fill_null(0).to_numpy()
            settled = table["hash"].is_null().to_numpy()
            equal = (hashes[1:] == hashes[:-1]) & ~settled[1:] & ~settled[:-1]
            repeated = settled | np.concatenate([[met], equal]) | np.concatenate([equal, [False]])
            ready = table.num_rows - (batch is not None)
            met = bool(equal[-1]) if len(equal) else met
            waiting = table.slice(ready).combine_chunks().to_batches()[0] if batch is not None else None
            done = table.slice(0, ready).filter(pa.array(repeated[:ready] & table["doc"].is_valid().to_numpy()[:ready]))
            yield from done.select(["doc", "start"]).to_batches()

    together = hashed.repartition(F.coalesce("hash", "doc")).sortWithinPartitions("hash")
    return together.mapInArrow(run, "doc bigint, start int").groupBy("doc").agg(F.collect_set("start").alias("starts"))


def without_words(text: bytes, windows: Iterable[int]) -> tuple[bytes, int, int]:
    """``text`` without the words that the windows starting at ``windows`` cover, its number of
    words and of removed words. White space before a removed word goes with it."""
    spans = [m.span() for m in WORD.finditer(text)]
    covered = np.zeros(len(spans), dtype=bool)
    for p in windows:
        covered[p : p + WINDOW_WORDS] = True
    ends = [0, *[end for _, end in spans]]
    kept = [text[ends[k] : ends[k + 1]] for k in np.flatnonzero(~covered)]
    return b"".join(kept) + text[ends[-1] :], len(spans), int(covered.sum())


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             n_words: str = "n_words", n_removed: str = "n_removed") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and two counts of words (longs): in the
    text before, and removed from it.

    One row comes back per row given. Every copy of a passage goes, the first one included; a text
    that wholly repeats becomes empty or white space. NULL texts stay NULL and have no words. Repeated rows
    count as copies of each other. Rows are told apart by a 64-bit hash of key and text.
    """
    others = [c for c in docs.columns if c not in (text, n_words, n_removed)]
    doc = F.xxhash64(F.lit(0), F.col(key), F.col(text)).alias("doc")
    copies = _copies(docs.select(doc, F.xxhash64(F.lit(1), F.col(text)).alias("d1"), F.xxhash64(F.lit(2), F.col(text)).alias("d2")))
    rest = F.struct(F.lit(True).alias("row"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others)]).alias("rest")
    # all reads below take all three columns, and so share this one shuffle of the texts
    rows = docs.select(doc, F.col(text).cast("string").alias("text"), rest).repartition("doc")
    anchors = _repeated_starts(_hashed(rows.join(copies, "doc", "left").select("doc", "text", "idle", "rest"), anchors=True))
    near = rows.join(anchors, "doc").select("doc", "text", F.lit(False).alias("idle"), "starts", "rest")
    windows = _repeated_starts(_hashed(near, anchors=False))
    marked = rows.join(windows, "doc", "left").join(copies, "doc", "left").select("rest", "text", "idle", "starts")
    schema = T.StructType([marked.schema["rest"], marked.schema["text"], T.StructField("words", T.LongType()), T.StructField("removed", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, removed = [], [], []
            for value, idle, starts in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3)):
                value, starts = value.as_py(), starts.as_py()
                kept, n, cut = value, len((value or b"").split()), 0
                if idle.is_valid:  # it has copies, so all windows repeat
                    starts = range(0, n - WINDOW_WORDS + 1)
                if starts:
                    kept, n, cut = without_words(value, starts)
                texts.append(kept)
                words.append(n)
                removed.append(cut)
            columns = [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["rest", "text", "words", "removed"])

    cut = marked.mapInArrow(run, schema)
    columns = [F.col("text").alias(c) if c == text else F.col(f"rest.c{others.index(c)}").alias(c) for c in docs.columns if c not in (n_words, n_removed)]
    return cut.select(*columns, F.col("words").alias(n_words), F.col("removed").alias(n_removed))
