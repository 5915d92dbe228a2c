"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of opening turns. Building a trie conversation by conversation would put
its top into one task, so whole sequences are collapsed first: identical conversations become one
sequence with a weight and the list of its conversations. An anti-join with all proper prefixes then
finds the leaves, and every prefix adds up the weights of the sequences that start with it.

Turns take part as digests, so texts are read once and never shuffled. A node is named by a chain of
digests, one step per turn.

Of a node's conversations the smallest one owns it. Whoever owns a node owns all that it goes through
below, so each sequence owns the end of its path, and what a subtree saves is a sum over such ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.llm.lookup import look_up
from varlake.sources.scratch import materialize

TURNS = "array<struct<digest: binary, n_bytes: bigint>>"
TIE_CHARS = 32
LIST_BITS = 16
"""Keys that agree in all but this many bits are listed together."""


def digested_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``key`` and ``turns``, one row per conversation: digest of role and text, and bytes of the text, in order.

    Turns are ordered by ``turn``, NULL first; those with the same number by role, then by the first
    characters of their text. A NULL role or text is empty. Repeated rows are turns of their own; rows
    without a key belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    one = F.struct(F.col(turn).alias("turn"), role.alias("role"), F.left(text, F.lit(TIE_CHARS)).alias("start"), digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    ordered = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    return ordered.select(key, F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["n_bytes"].alias("n_bytes"))).alias("turns"))


def _sequences(conversations: DataFrame) -> DataFrame:
    """The distinct sequences: ``owner`` (smallest key), ``weight``, the names of all prefixes in
    ``nodes`` with the bytes of their last turns in ``sizes``, and the digest of the keys in ``ends``.

    ``conversations`` has ``key`` and ``turns``.
    """
    same = F.struct(F.xxhash64(F.lit(0), "turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b"))
    lists = conversations.select("key", same.alias("same")).groupBy("same", F.shiftright("key", LIST_BITS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("key")), ",").alias("keys"), F.count("*").alias("n"), F.min("key").alias("first"))

    def end_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parts of lists come in order; a list's digest grows with them, so it is never held whole."""
        same, digest, weight, owner = None, hashlib.sha256(), 0, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["same"] != same:
                    done.append((owner, weight, digest.hexdigest()))
                    same, digest, weight, owner = row["same"], hashlib.sha256(), 0, row["first"]
                digest.update(("," if weight else "").encode() + row["keys"].encode())
                weight += row["n"]
            yield finished(done)
        yield finished([(owner, weight, digest.hexdigest())])

    def finished(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*[d for d in done if d[1]])) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["owner", "weight", "ends"])

    def with_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes = [], []
            for turns in batch.column(3).to_pylist():
                names = [b""]
                for turn in turns:
                    names.append(hashlib.blake2b(names[-1] + turn["digest"], digest_size=16).digest())
                nodes.append(names)
                sizes.append([0, *(turn["n_bytes"] for turn in turns)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(nodes, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))], names=["owner", "weight", "ends", "nodes", "sizes"])

    ends = lists.repartition("same").sortWithinPartitions("same", "part").mapInArrow(end_lists, "owner bigint, weight bigint, ends string")
    turns = conversations.select(F.col("key").alias("owner"), "turns")
    return ends.join(turns, "owner").select("owner", "weight", "ends", "turns").mapInArrow(
        with_prefixes, "owner bigint, weight bigint, ends string, nodes array<binary>, sizes array<bigint>")


def _shares(sequences: DataFrame) -> DataFrame:
    """What each sequence adds to the nodes on its path: ``saved`` bytes of the nodes it owns at or below, and ``children`` it owns.

    ``sequences`` has ``owner``, ``nodes`` and ``own``: what each node that it owns saves, in order; these end its path.
    The row with a ``below`` is the node under which the sequence's own part starts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, names, saved, children, below = [], [], [], [], []
            for owner, nodes, own in zip(*(c.to_pylist() for c in batch.columns)):
                start, length = len(nodes) - len(own), len(nodes)
                savings = np.zeros(length, np.int64)
                savings[start:] = np.cumsum(own[::-1])[::-1]
                savings[:start] = savings[start]
                owners += [owner] * length
                names += nodes
                saved.append(savings)
                children.append((np.arange(1, length + 1) >= max(start, 1)) & (np.arange(1, length + 1) < length))
                below.append(np.arange(length) == start - 1)
            arrays = [np.concatenate([*x, np.zeros(0, x[0].dtype if x else np.int64)]) for x in (saved, children, below)]
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(names, pa.binary()), pa.array(arrays[0].astype(np.int64)), pa.array(arrays[1].astype(np.int64)), pa.array(arrays[2].astype(bool))],
                                             names=["owner", "node", "saved", "children", "below"])

    return sequences.select("owner", "nodes", "own").mapInArrow(run, "owner bigint, node binary, saved bigint, children bigint, below boolean")


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per distinct sequence of opening turns, from the empty one (depth 0) on.

    Takes one row per conversation, with a whole number as key and turns as :func:`digested_turns`
    gives them; NULL turns count as none. Returns ``conv_id`` (the smallest key that starts so), ``depth``,
    ``parent_conv_id`` (NULL for depth 0), ``n_convs``, ``n_children``, ``n_leaves`` (nodes below, or the
    node itself, without children), ``saved_tokens`` (bytes that needn't be stored or read twice: over all
    nodes from here down, those of the last text for every conversation but one) and ``ends_sha256``, the
    digest of the ascending list of keys that end here. Without conversations there are no rows.
    """
    spark = conversations.sparkSession
    rows = conversations.select(F.col(key).cast("long").alias("key"), F.coalesce(turns, F.array().cast(TURNS)).alias("turns"))
    sequences = materialize(spark, _sequences(materialize(spark, rows, "conversations")), "sequences")
    last = F.element_at("nodes", -1)
    inner = sequences.select(F.explode(F.slice("nodes", 1, F.size("nodes") - 1)).alias("last")).distinct()
    leaves = sequences.select("owner", last.alias("last")).join(inner, "last", "left_anti").select("owner", F.lit(1).alias("leaf"))
    paths = sequences.join(leaves, "owner", "left").select("owner", "weight", "leaf", F.posexplode(F.arrays_zip("nodes", "sizes")).alias("depth", "at"))
    nodes = paths.groupBy(F.col("at.nodes").alias("node")).agg(
        F.min("owner").alias("conv_id"), F.max("depth").cast("long").alias("depth"), F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.max("at.sizes").alias("n_bytes"))
    nodes = materialize(spark, nodes, "nodes")

    saving = F.struct("depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    owned = nodes.groupBy(F.col("conv_id").alias("owner")).agg(F.sort_array(F.collect_list(saving)).getField("saved").alias("own"))
    shares = materialize(spark, _shares(sequences.join(owned, "owner")), "shares")
    sums = shares.groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("children").alias("n_children"))
    whole = materialize(spark, nodes.join(sums, "node"), "summed-nodes")

    # a node's parent has the same owner, but for the first node that a sequence owns
    starts = shares.where("below").select("owner", "node")
    parents = whole.select("node", F.col("conv_id").alias("parent"), "n_children")
    above = look_up(starts, parents, "node", "n_children", whole.count()).select(F.col("owner").alias("conv_id"), "parent")
    first = whole.groupBy("conv_id").agg(F.min("depth").alias("depth")).join(above, "conv_id")
    ends = sequences.select(last.alias("node"), "ends")
    return whole.join(first, ["conv_id", "depth"], "left").join(ends, "node", "left").select(
        "conv_id", "depth", F.coalesce("parent", F.when(F.col("depth") > 0, F.col("conv_id"))).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
