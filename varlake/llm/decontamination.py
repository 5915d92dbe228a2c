"""Finds documents that contain passages of benchmark items, reordered ones included.

Documents are compared with an item by greedy string tiling: the longest stretch of words that both
share is marked as a tile, then the longest among what is left, until none of at least five words
remains. Tiles never overlap, and may come in any order. A document is contaminated if its tiles
cover enough of the item.

Shared stretches start from seeds. Every five-word window of the items is hashed, and a running
Karp-Rabin hash over each document finds the places where one occurs; only the first of neighbouring
places starts a stretch. Words are compared without
case and ASCII punctuation.

The benchmark is the query set: its items are taken in blocks of bounded size, and each block is
held against all documents where they lie. No document is shuffled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_TILE_WORDS = 5
MIN_COVERAGE = 0.5
"""Share of an item's words that tiles in one document must cover."""
BLOCK_CHARS = 8_000_000
"""Benchmark text per block, on average; what each task holds in memory."""

_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, as UTF-8; ASCII punctuation separates words."""
    return (text or "").lower().encode().translate(_PLAIN).split()


def running_hashes(words: list[bytes], size: int = MIN_TILE_WORDS) -> np.ndarray:
    """Karp-Rabin hashes, modulo 2**64, of all windows of ``size`` words. Comparable in one process only."""
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + codes[k : k + n]
    return total


def stretch(doc: list[bytes], item: list[bytes], d: int, i: int) -> int:
    """How many words are equal from ``d`` in the document and ``i`` in the item on."""
    most = min(len(doc) - d, len(item) - i)
    return next((n for n in range(most) if doc[d + n] != item[i + n]), most)


def tile(stretches: list[tuple[int, int, int]], least: int = MIN_TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of an item with stretches of a document.

    Takes all whole stretches that both share and returns the tiles, longest first; both as (start in the
    document, start in the item, words). What a tile leaves of another stretch takes part as stretches of its own.
    """
    in_doc, in_item = set(), set()
    queue = [(-n, d, i) for d, i, n in stretches if n >= least]
    heapq.heapify(queue)
    tiles = []
    while queue:
        longest, d, i = heapq.heappop(queue)
        taken = [k for k in range(-longest) if d + k in in_doc or i + k in in_item]
        if taken:
            for before, after in pairwise([-1, *taken, -longest]):
                if after - before > least:
                    heapq.heappush(queue, (before + 1 - after, d + before + 1, i + before + 1))
            continue
        in_doc.update(range(d, d - longest))
        in_item.update(range(i, i - longest))
        tiles.append((d, i, -longest))
    return tiles


class _Block:
    """A block of items with their seeds, ready to be held against documents."""

    def __init__(self, items: list[tuple]):
        self.items = [(key, plain_words(text)) for key, text in items]
        self.short = defaultdict(list)  # items without a window, by all of their words
        self.at = defaultdict(list)  # item, start and the window before, by window
        for number, (key, words) in enumerate(self.items):
            if 0 < len(words) < MIN_TILE_WORDS:
                self.short[tuple(words)].append(key)
            before = None
            for start, code in enumerate(running_hashes(words).tolist()):
                self.at[code].append((number, start, before))
                before = code
        codes = np.fromiter(self.at, dtype=np.uint64, count=len(self.at))
        self.shift = np.uint64(64 - max(16, int(len(codes)).bit_length() + 5))
        self.seen = np.zeros(1 << (64 - int(self.shift)), dtype=bool)  # most windows are dismissed here
        self.seen[codes >> self.shift] = True

    def matches(self, doc: list[bytes], coverage: float) -> Iterator[tuple]:
        """(item key, share covered, tiles) of the items that ``doc`` covers far enough."""
        yield from ((key, 1.0, 1) for key in (self.short.get(tuple(doc), ()) if len(doc) < MIN_TILE_WORDS else ()))
        codes = running_hashes(doc)
        shared = defaultdict(list)
        for d in np.flatnonzero(self.seen[codes >> self.shift]).tolist():
            last = int(codes[d - 1]) if d else -1
            for number, i in [(number, i) for number, i, before in self.at.get(int(codes[d]), ()) if before != last]:
                shared[number].append((d, i))  # only where a stretch starts
        for number, starts in shared.items():
            key, words = self.items[number]
            stretches = [(d, i, stretch(doc, words, d, i)) for d, i in starts]
            if sum(n for *_, n in stretches) < coverage * len(words):  # tiles can't cover more
                continue
            tiles = tile(stretches)
            share = sum(n for *_, n in tiles) / len(words)
            if tiles and share >= coverage:
                yield key, share, len(tiles)


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple]]:
    """The benchmark's items (key, text) in blocks of about ``BLOCK_CHARS``; one empty block if there are none."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).cast("string").alias("text")).where("text IS NOT NULL")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for number in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()]


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                           item: str = "item_id", item_text: str = "text", coverage: float = MIN_COVERAGE) -> DataFrame:
    """``key``, ``item``, ``coverage`` and ``n_tiles`` for each document and benchmark item whose
    words the document's tiles cover to at least ``coverage``.

    Items under five words match documents that hold nothing else; NULL texts match nothing. Each row of ``docs``
    is judged for itself, so repeated rows repeat their matches.
    """
    columns = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    kinds = columns.schema["doc"].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    types = f"doc {kinds[0]}, item {kinds[1]}, coverage double, n_tiles int"
    parts = [columns.mapInArrow(_matcher(items, coverage), types) for items in _blocks(benchmark, item, item_text)]
    return reduce(DataFrame.union, parts).select(F.col("doc").alias(key), F.col("item").alias(item), "coverage", "n_tiles")


def _matcher(items: list[tuple], coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(items)
        for batch in batches:
            docs, keys, shares, tiles = [], [], [], []
            for row, value in enumerate(batch.column(1)):
                for key, share, n in block.matches(plain_words(value.as_py()), coverage):
                    docs.append(row)
                    keys.append(key)
                    shares.append(share)
                    tiles.append(n)
            if docs:
                columns = [batch.column(0).take(pa.array(docs)), pa.array(keys), pa.array(shares, pa.float64()), pa.array(tiles, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "item", "coverage", "n_tiles"])

    return run


def without_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         item: str = "item_id", item_text: str = "text", coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs`` that :func:`contaminated_documents` finds nothing in, unchanged and in place."""
    position = docs.columns.index(text)
    for items in _blocks(benchmark, item, item_text):
        docs = docs.mapInArrow(_filter(items, position, coverage), docs.schema)
    return docs


def _filter(items: list[tuple], position: int, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(items)
        for batch in batches:
            texts = batch.column(position)
            clean = [next(block.matches(plain_words(t.as_py()), coverage), None) is None for t in texts]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return run
