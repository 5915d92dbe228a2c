"""Scores documents with a word bigram model, seen as a weighted automaton.

States are contexts: every word of the training texts has one, and so has the end of a text. A state's
arcs carry the discounted probabilities of all words seen to follow it, each with its share of the
probability by single words. Any other word takes the state's failure arc, which has a weight of its
own, to the root; the root has an arc for every word of the training texts and one for all unknown
words together. A text's score adds up the log probabilities along its path.

Neither the words nor the pairs are ever held whole. Documents are coded in blocks, and a block's
distinct pairs are dealt by their first word to parts of bounded size. A part adds up what all blocks
counted and answers each block with just the counts of the pairs that it asked for. The pairs of very
frequent words, of which there can only be few, are dealt by their second word, so that no part gets
all that follows such a word. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from varlake.sources.scratch import materialize

BLOCK_DOCS = 2_000
"""Documents per block, at most."""
BLOCK_BYTES = 8_000_000
"""Bytes of text from which on a block ends, so that long documents don't add up."""
PART_TOKENS = 1_000_000
"""Tokens per part, on average."""
FREQUENT_WORDS = 1_000
"""Words whose pairs are spread over all parts, at most. Results don't depend on it."""
PAIR_DISCOUNT = 0.5
END = b"\n"
"""Stands for the end of a text; no word contains it."""


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case, then the end."""
    return [*(text or b"").lower().split(), END]


def _pack(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)


def _cut(batch: pa.RecordBatch, block_docs: int) -> Iterator[pa.RecordBatch]:
    """``batch`` (texts in its third column) in blocks of ``block_docs`` documents or ``BLOCK_BYTES``, whichever comes first."""
    start, size = 0, 0
    for row, text in enumerate(batch.column(2).cast(pa.binary()), 1):
        size += len(text.as_buffer()) if text.is_valid else 0
        if size >= BLOCK_BYTES or row - start == block_docs or row == batch.num_rows:
            yield batch.slice(start, row - start)
            start, size = row, 0


def _code(rows: DataFrame, key_type: T.DataType, block_docs: int) -> DataFrame:
    """One row per block of ``rows`` (``key``, ``held_out``, ``text``): the documents' keys, marks and
    lengths, the sorted hashes of its words, its texts as positions among them, and frequent words."""
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("keys", T.ArrayType(key_type)), T.StructField("held_out", T.ArrayType(T.BooleanType())),
                           T.StructField("n_tokens", T.LongType()), *[T.StructField(c, T.BinaryType()) for c in ("lengths", "words", "codes")], T.StructField("frequent", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for docs in _cut(batch, block_docs):
                numbers: defaultdict[bytes, int] = defaultdict()
                numbers.default_factory = numbers.__len__
                texts = []
                for text in docs.column(2).cast(pa.binary()):
                    found = tokens(text.as_py())
                    texts.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                words = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))
                order = np.argsort(words)
                places = np.empty(len(words), np.int32)
                places[order] = np.arange(len(words), dtype=np.int32)
                words, codes = words[order], places[np.concatenate(texts)]
                frequent = words[np.bincount(codes) * FREQUENT_WORDS >= len(codes)].view(np.int64)
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                lengths = np.array([len(x) for x in texts])
                packed = [pa.array([_pack(x)], pa.binary()) for x in (lengths, words, codes)]
                yield pa.RecordBatch.from_arrays([pa.array([block]), whole(docs.column(0)), whole(docs.column(1)), pa.array([len(codes)]), *packed, whole(pa.array(frequent))], names=schema.names)
                block += 1

    return rows.mapInArrow(run, schema)


def _routes(words: np.ndarray, frequent: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word, from its hash; inverted (so negative) for frequent words."""
    part = ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    return np.where(np.isin(words, frequent), ~part, part)


class _Pairs:
    """The distinct neighbours in a block's texts, in the order in which parts are asked for them."""

    def __init__(self, codes: np.ndarray, routes: np.ndarray):
        # Every text ends with an end, which is also what the next one starts after.
        distinct, at = np.unique(np.roll(codes, 1).astype(np.int64) * len(routes) + codes, return_inverse=True)
        first, second = np.divmod(distinct, len(routes))
        part = np.where(routes[first] < 0, routes[second], routes[first])
        part = np.where(part < 0, ~part, part)
        order = np.argsort(part, kind="stable")
        places = np.empty(len(order), np.int64)
        places[order] = np.arange(len(order))
        self.first, self.second, self.part, self.at = first[order], second[order], part[order], places[at]
        # Where the pairs of another first word, or for another part, begin.
        self.runs = np.flatnonzero(np.diff(self.first, prepend=-1) | np.diff(self.part, prepend=-1))


def _ask(coded: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """Each block's distinct pairs and their counts in its training texts, by ``part``."""
    names = ["part", "block", "contexts", "sizes", "following", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                block, held_out, lengths, words, codes = (batch.column(c)[r].as_py() for c in ("block", "held_out", "lengths", "words", "codes"))
                words = _unpack(words, np.uint64)
                pairs = _Pairs(_unpack(codes, np.int32), _routes(words, frequent, parts))
                training = np.repeat(~np.array(held_out), _unpack(lengths))
                counts = np.bincount(pairs.at[training], minlength=len(pairs.first))
                sizes = np.diff(pairs.runs, append=len(pairs.first))
                starts = np.flatnonzero(np.diff(pairs.part, prepend=-1))
                rows = []
                for start, end in zip(starts, [*starts[1:], len(pairs.first)]):
                    own = slice(*np.searchsorted(pairs.runs, [start, end]))
                    arrays = (words[pairs.first[pairs.runs[own]]], sizes[own], words[pairs.second[start:end]], counts[start:end])
                    rows.append((int(pairs.part[start]), block, *map(_pack, arrays)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=names)

    return coded.select("block", "held_out", "lengths", "words", "codes").mapInArrow(run, "part bigint, block bigint, contexts binary, sizes binary, following binary, counts binary")


def _answer(asked: DataFrame, frequent: np.ndarray) -> DataFrame:
    """For each row of ``asked``, the ``counts`` of its pairs in all training texts, and how often its
    contexts were ``seen`` and by how many words they were ``followed``.

    One more row per part, without a block, has the part's totals over its words, and for frequent
    words (``word``, ``n``, ``followers``) what the part knows of them.
    """
    totals = ["total", "distinct", "once", "twice"]
    schema = "part bigint, block bigint, counts binary, seen binary, followed binary, " + ", ".join(f"{c} bigint" for c in totals) + ", spread array<struct<word: bigint, n: bigint, followers: bigint>>"
    types = [pa.int64(), pa.int64(), *[pa.binary()] * 3, *[pa.int64()] * 4, pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64()), ("followers", pa.int64())]))]
    names = ["part", "block", "counts", "seen", "followed", *totals, "spread"]

    def run(asked: pa.Table) -> pa.Table:
        column = lambda name, kind=np.int64: [_unpack(x, kind) for x in asked[name].to_pylist()]
        contexts, following = column("contexts", np.uint64), column("following", np.uint64)
        words, context = np.unique(np.concatenate(contexts), return_inverse=True)
        first, second = np.repeat(context, np.concatenate(column("sizes"))), np.concatenate(following)
        order = np.lexsort((second, first))
        new = np.diff(first[order], prepend=-1) != 0
        new[1:] |= second[order][1:] != second[order][:-1]
        starts = np.flatnonzero(new)
        sums = np.add.reduceat(np.concatenate(column("counts"))[order], starts)
        counts = np.empty(len(order), np.int64)
        counts[order] = sums[np.cumsum(new) - 1]
        owner = first[order][starts]
        seen = np.zeros(len(words), np.int64)
        np.add.at(seen, owner, sums)
        followed = np.bincount(owner[sums > 0], minlength=len(words))
        cut = lambda values, like: map(_pack, np.split(values, np.cumsum([len(x) for x in like])[:-1]))
        answers = zip(asked["part"].to_pylist(), asked["block"].to_pylist(), cut(counts, following), cut(seen[context], contexts), cut(followed[context], contexts))
        common = np.isin(words, frequent)
        own = seen[~common]
        spread = [{"word": w, "n": n, "followers": k} for w, n, k in zip(words[common].view(np.int64).tolist(), seen[common].tolist(), followed[common].tolist())]
        facts = (asked["part"][0].as_py(), None, None, None, None, int(own.sum()), int((own > 0).sum()), int((own == 1).sum()), int((own == 2).sum()), spread)
        rows = [*((*a, None, None, None, None, None) for a in answers), facts]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    return asked.groupBy("part").applyInArrow(run, schema)


class Weights:
    """What arcs weigh, from counts in the training texts: ``total`` tokens, ``distinct`` words, and
    how many of these were seen ``once`` and ``twice``."""

    def __init__(self, total: int, distinct: int, once: int, twice: int):
        self.total, self.distinct = total, distinct
        self.discount = once / (once + 2 * twice) if once and twice else 0.5

    def root(self, seen: np.ndarray) -> np.ndarray:
        """Probability of words by how often they were seen, without context; for 0, of all unknown words."""
        return np.where(seen > 0, seen - self.discount, self.discount * self.distinct) / self.total if self.total else np.ones(len(seen))

    def arc(self, count: np.ndarray, seen: np.ndarray, followers: np.ndarray, root: np.ndarray) -> np.ndarray:
        """Probability of words with the given ``root`` probability that came ``count`` times after a
        context, which was ``seen`` so often and followed by so many different words."""
        often = np.maximum(seen, 1)
        failure = np.where(seen > 0, PAIR_DISCOUNT * followers / often, 1)
        return np.where(count > 0, count - PAIR_DISCOUNT, 0) / often + failure * root


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", block_docs: int = BLOCK_DOCS, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Scores every document with a model learnt from those that aren't ``held_out``.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by single words with add-one
    smoothing) and ``score`` (by the automaton). A NULL text is an end alone. One row comes back for
    each row given. Without any training text all tokens are unknown and ``score`` is zero.
    """
    spark, key_type = docs.sparkSession, docs.schema[key].dataType
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text"))
    coded = materialize(spark, _code(rows, key_type, block_docs), "coded")
    parts = (coded.agg(F.sum("n_tokens")).first()[0] or 0) // part_tokens + 1
    common = coded.select(F.explode("frequent").alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()
    frequent = np.array([r.word for r in common], np.int64).view(np.uint64)
    answers = materialize(spark, _answer(_ask(coded, frequent, parts), frequent), "counts")

    facts = answers.where("block IS NULL")
    spread = {r.word: (r.n, r.followers) for r in facts.select(F.inline("spread")).groupBy("word").agg(F.sum("n").alias("n"), F.sum("followers").alias("followers")).collect()}
    totals = [x or 0 for x in facts.agg(*[F.sum(c) for c in ("total", "distinct", "once", "twice")]).first()]
    often = [n for n, _ in spread.values()]
    weights = Weights(*(a + b for a, b in zip(totals, (sum(often), sum(n > 0 for n in often), often.count(1), often.count(2)))))
    schema = T.StructType([T.StructField(key, key_type), T.StructField("held_out", T.BooleanType())]
                          + [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")]
                          + [T.StructField(c, T.DoubleType()) for c in ("base_score", "score")])

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        lengths, codes, routes, common = (_unpack(block[c][0].as_py(), kind) for c, kind in (("lengths", np.int64), ("codes", np.int32), ("routes", np.int64), ("common", np.int64)))
        pairs, answers = _Pairs(codes, routes), answers.sort_by("part")
        counts, *contexts = (np.concatenate([_unpack(x) for x in answers[c].to_pylist()]) for c in ("counts", "seen", "followed"))
        seen, followers = np.zeros((2, len(routes)), np.int64)
        seen[pairs.first[pairs.runs]], followers[pairs.first[pairs.runs]] = contexts
        if len(common):
            seen[routes < 0], followers[routes < 0] = np.array([spread[w] for w in common.tolist()]).T
        root = weights.root(seen)
        steps = np.log10(weights.arc(counts, seen[pairs.first], followers[pairs.first], root[pairs.second]))
        base = np.log10((seen + 1) / (weights.total + weights.distinct + 1))
        starts = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(x, starts) for x in ((seen > 0).astype(np.int64)[codes], base[codes], steps[pairs.at])]
        keys, marks = (block[c].combine_chunks().flatten() for c in ("keys", "held_out"))
        return pa.table([keys, marks, lengths, sums[0], np.full(len(lengths), weights.total), *sums[1:]], names=schema.names)

    slim = _with_routes(coded, frequent, parts)
    return slim.groupBy("block").cogroup(answers.where("block IS NOT NULL").select("block", "part", "counts", "seen", "followed").groupBy("block")).applyInArrow(run, schema)


def _with_routes(coded: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """``coded`` with the ``routes`` of its words, which take far less room, in place of their hashes;
    only those of frequent words are kept, as ``common``."""
    kept = ["block", "keys", "held_out", "lengths", "codes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_unpack(x.as_py(), np.uint64) for x in batch.column("words")]
            routes = [_routes(w, frequent, parts) for w in words]
            added = [pa.array(map(_pack, routes), pa.binary()), pa.array([_pack(w[r < 0]) for w, r in zip(words, routes)], pa.binary())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *added], names=[*kept, "routes", "common"])

    schema = T.StructType([*coded.select(kept).schema, T.StructField("routes", T.BinaryType()), T.StructField("common", T.BinaryType())])
    return coded.select(*kept, "words").mapInArrow(run, schema)
