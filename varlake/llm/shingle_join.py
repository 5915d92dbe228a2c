"""Groups of documents whose sets of word shingles overlap strongly (a Jaccard similarity join).

1. Shingles that only one set holds can't be shared. Shingles are dealt to parts by their hash, and parts
   return those that several sets hold, with their number of holders. A shingle that repeats within a
   block of documents sends just its count, so a passage in a third of all documents crowds no part.
2. Shingles have one global order, rare ones first. Similar sets share one of their first shingles, so
   only sets that meet under such a shingle are compared.
3. Under every shingle one set leads: the one with the fewest shingles of its own. All others are
   compared with it. The global order is cut into fragments; shared shingles are counted per fragment
   and pair, and summed per pair.
4. Sets that meet but aren't yet in one group are compared with each other, in blocks of bounded size. These
   count fragment by fragment too, but sum in memory: to shuffle counts of all their pairs could cost far
   more than the documents. Most groups of near copies are whole by then and skip this step.

Sets and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from varlake.llm.components import connected_components
from varlake.llm.lookup import look_up
from varlake.sources.scratch import materialize

SHINGLE_WORDS = 4
PERCENT = 85
"""Sets are linked if their intersection is at least this much of their union."""
PART_SHINGLES = 1_000_000
"""Shingles per part, on average, and per block of documents, unless one document has more."""
BLOCK_SETS = 256
"""Sets per side of a block comparison."""
FRAGMENT_SHINGLES = 4_096
"""Shingles that a block comparison counts at a time."""


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles, A-Z in lower case. Fewer words make one shingle, none make none."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    runs = zip(*[found[k:] for k in range(words)]) if len(found) >= words else [found]
    return np.unique(np.fromiter(map(xxh3_64_intdigest, map(b" ".join, runs)), np.uint64))


def _block(keys: pa.Array, sets: list[np.ndarray], block: int, parts: int) -> Iterator[tuple]:
    """What a block of documents sends: one row that stays whole, and one for each part.

    Rows are ``part``, ``block``, ``docs`` and the binary columns ``shingles``, ``sets``, ``repeated`` and ``times``.
    """
    names = np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
    docs = [{"key": k, "n": len(s), "set": int(name) if len(s) else None} for k, s, name in zip(keys.to_pylist(), sets, names)]
    _, first = np.unique(names, return_index=True)
    every = np.concatenate([sets[i] for i in first])
    owner = np.repeat(names[first], [len(sets[i]) for i in first])
    distinct, at, times = np.unique(every, return_inverse=True, return_counts=True)
    again = times[at] > 1
    yield ~block, block, docs, every[again].tobytes(), owner[again].tobytes(), b"", b""
    single, repeated = (every[~again], owner[~again]), (distinct[times > 1], times[times > 1].astype(np.int64))
    part_of = lambda values: ((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    routes = [part_of(single[0]), part_of(repeated[0])]
    orders = [np.argsort(r, kind="stable") for r in routes]
    edges = [np.searchsorted(r[o], np.arange(parts + 1)) for r, o in zip(routes, orders)]
    for part in range(parts):
        own, more = (o[e[part] : e[part + 1]] for o, e in zip(orders, edges))
        if len(own) or len(more):
            yield part, block, None, *(x.tobytes() for x in (single[0][own], single[1][own], repeated[0][more], repeated[1][more]))


def _held_by_several(rows: list[dict]) -> pa.RecordBatch | None:
    """The shingles of one part that several sets hold: with each set, or with each block in which they repeat."""
    joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    single, owner, repeated, times = joined("shingles", np.uint64), joined("sets", np.int64), joined("repeated", np.uint64), joined("times", np.int64)
    block = np.repeat([r["block"] for r in rows], [len(r["repeated"]) // 8 for r in rows]).astype(np.int64)
    order = np.lexsort((owner, single))
    single, owner = single[order], owner[order]
    new = np.ones(len(single), bool)  # copies of a set in several blocks count once
    new[1:] = (single[1:] != single[:-1]) | (owner[1:] != owner[:-1])
    single, owner = single[new], owner[new]
    every, at = np.unique(np.concatenate([single, repeated]), return_inverse=True)
    uses = np.zeros(len(every), np.int64)
    np.add.at(uses, at, np.concatenate([np.ones(len(single), np.int64), times]))
    shared = uses[at] > 1
    sets = pa.array(np.concatenate([owner, block]), mask=np.arange(len(at)) >= len(single))
    blocks = pa.array(np.concatenate([owner, block]), mask=np.arange(len(at)) < len(single))
    return pa.RecordBatch.from_arrays([sets, pa.array(every[at].view(np.int64)), pa.array(uses[at]), blocks], names=["set", "shingle", "uses", "block"]).filter(pa.array(shared))


def _indexed(docs: DataFrame, key: str, text: str, words: int, part_shingles: int) -> DataFrame:
    """The documents (``docs``: ``key``, ``n``, ``set``, by block) and all shared shingles, as :func:`_held_by_several`
    gives them; those that repeat in a block come again with their sets, without ``uses``."""
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    parts = size // 6 // part_shingles + 1
    doc = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n", T.LongType()), T.StructField("set", T.LongType())])
    packed = ["shingles", "sets", "repeated", "times"]
    sent = T.StructType([T.StructField("part", T.LongType()), T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(doc)), *[T.StructField(c, T.BinaryType()) for c in packed]])
    found = T.StructType([*[T.StructField(c, T.LongType()) for c in ("set", "shingle", "uses", "block")], T.StructField("docs", T.ArrayType(doc))])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            doc_type = pa.list_(pa.struct([("key", batch.column(0).type), ("n", pa.int64()), ("set", pa.int64())]))
            types = [pa.int64(), pa.int64(), doc_type, *[pa.binary()] * 4]
            start, sets, held = 0, [], 0
            for row, value in enumerate(batch.column(1).cast(pa.binary()), 1):
                sets.append(shingles(value.as_py() or b"", words))
                held += len(sets[-1])
                if held >= part_shingles or row == batch.num_rows:
                    columns = zip(*_block(batch.column(0).slice(start, len(sets)), sets, block, parts))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=sent.names)
                    start, sets, held, block = row, [], 0, block + 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a part come together, and those without one first."""
        waiting: list[dict] = []
        for batch in batches:
            nothing = lambda batch, count: pa.nulls(count, batch.schema.field("docs").type)
            for row in range(batch.num_rows):
                part = batch.column(0)[row].as_py()
                if waiting and waiting[0]["part"] != part:
                    shared = _held_by_several(waiting)
                    yield pa.RecordBatch.from_arrays([*shared.columns, nothing(batch, shared.num_rows)], names=found.names)
                    waiting = []
                if part >= 0:
                    waiting.append({c: batch.column(c)[row].as_py() for c in ("part", "block", *packed)})
                    continue
                block, own, repeated, sets = (batch.column(c)[row] for c in ("block", "docs", "shingles", "sets"))
                repeated, sets = (np.frombuffer(x.as_py(), np.int64) for x in (repeated, sets))
                none = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(repeated), none, pa.array(np.full(len(sets), block.as_py())), nothing(batch, len(sets))], names=found.names)
                yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 4, batch.column(2).slice(row, 1)], names=found.names)
        if waiting:
            shared = _held_by_several(waiting)
            yield pa.RecordBatch.from_arrays([*shared.columns, nothing(batch, shared.num_rows)], names=found.names)

    rows = docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(send, sent)
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(gather, found)


def _least(n: Column, percent: int) -> Column:
    """The smallest overlap that a set of ``n`` shingles needs with any set that it is linked with."""
    return F.ceil(n * percent / F.lit(100)).cast("int")


def _fragment(shingle: Column) -> Column:
    """The fragment of the global order that a shingle is in: shingles go by the magnitude of their uses, then by their hash."""
    return (F.floor(F.log2(shingle["uses"])) * 4 + F.shiftrightunsigned(shingle["shingle"], 62)).cast("int")


def _led_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The linked ones of ``pairs`` (``leader``, ``leader_n``, ``set``, ``n``), as ``a`` and ``b``."""
    pieces = sets.select("set", F.explode("shared").alias("s")).groupBy("set", _fragment(F.col("s")).alias("fragment")).agg(F.collect_list("s.shingle").alias("piece"))
    uses = pairs.groupBy("leader").agg(F.count("*").alias("uses"))
    leading = pieces.select(F.col("set").alias("leader"), "fragment", F.col("piece").alias("leader_piece")).join(uses, "leader")
    met = look_up(pairs, leading, "leader", "uses", pairs.count(), busy_keys=100).join(pieces, ["set", "fragment"])
    partial = met.select("leader", "set", "leader_n", "n", F.size(F.array_intersect("leader_piece", "piece")).alias("count"))
    both = partial.groupBy("leader", "set", "leader_n", "n").agg(F.sum("count").alias("both"))
    linked = both.where(F.col("both") * 100 >= (F.col("leader_n") + F.col("n") - F.col("both")) * percent)
    return linked.select(F.col("leader").alias("a"), F.col("set").alias("b"))


def _block_links(rows: DataFrame, percent: int) -> DataFrame:
    """Links between different groups (``root``) among the sets that share a ``unit``, enough to join all that are linked."""

    def run(unit: pa.Table) -> pa.Table:
        sets, sizes, roots = (unit[c].to_numpy() for c in ("set", "n", "root"))
        held = unit["held"].combine_chunks()
        _, codes = np.unique(held.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), held.value_lengths().to_numpy())
        order = np.argsort(codes, kind="stable")
        codes, owner = codes[order], owner[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, codes[-1] + 1, FRAGMENT_SHINGLES):
            own = slice(*np.searchsorted(codes, [start, start + FRAGMENT_SHINGLES]))
            fragment = np.zeros((len(sets), FRAGMENT_SHINGLES), np.float32)
            fragment[owner[own], codes[own] - start] = 1
            both += fragment @ fragment.T
        linked = (both * 100 >= (sizes[:, None] + sizes - both) * percent) | (roots[:, None] == roots)
        group, before = np.arange(len(sets)), None
        while before is None or (group != before).any():
            before, group = group, np.where(linked, group, len(sets)).min(axis=1)
        joined = roots != roots[group]
        return pa.table({"a": roots[joined], "b": roots[group[joined]]})

    return rows.groupBy("unit").applyInArrow(run, "a bigint, b bigint")


def _remaining_links(entries: DataFrame, sets: DataFrame, total: int, percent: int, block_sets: int) -> DataFrame:
    """Links between groups among sets that meet under a shingle (``entries``: ``shingle``, ``set``, ``n``, ``root``).

    Shingles under which the same sets meet are one case. Where two sets meet, one led the other and all is known."""
    mark = F.xxhash64("set").cast("decimal(38,0)")
    lists = entries.groupBy("shingle").agg(F.count("*").alias("members"), F.sum(mark).alias("mark"), F.min("root").alias("least"), F.max("root").alias("most"))
    cases = lists.where("members > 2 AND least <> most").groupBy("members", "mark").agg(F.min("shingle").alias("shingle"))
    sides = F.ceil(F.col("members") / block_sets).cast("int")
    cases = cases.select("shingle", "members", sides.alias("sides"))
    met = look_up(entries, cases, "shingle", "members", total)
    side = F.pmod(F.xxhash64("set"), F.col("sides")).cast("int")
    dealt = met.select("shingle", "set", "n", "root", side.alias("side"), F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other"))
    unit = F.struct("shingle", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))
    held = sets.select("set", F.transform("shared", lambda s: s["shingle"]).alias("held"))
    return _block_links(dealt.select(unit.alias("unit"), "set", "n", "root").join(held, "set"), percent)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT,
                      part_shingles: int = PART_SHINGLES, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``key``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest key reachable over links.

    One row per row of ``docs``. A text without words, or NULL, has no shingles and is linked with nothing, not
    even its like. Repeated rows fall into one group. A NULL key is smallest only in a group without others.
    """
    spark = docs.sparkSession
    found = materialize(spark, _indexed(docs, key, text, words, part_shingles), "shingles")
    members = found.where("docs IS NOT NULL").select(F.inline("docs"))
    classes = materialize(spark, members.where("set IS NOT NULL").groupBy("set").agg(F.min("key").alias("first"), F.max("n").alias("n"), F.count("*").alias("copies")), "classes")

    held = found.where("docs IS NULL")
    answers = held.where("set IS NULL").select("block", "shingle", "uses")
    repeated = held.where("uses IS NULL").select("block", "shingle", "set").join(answers, ["block", "shingle"])
    shared = held.where("uses IS NOT NULL AND set IS NOT NULL").select("set", "shingle", "uses").union(repeated.select("set", "shingle", "uses"))
    sets = shared.groupBy("set").agg(F.sort_array(F.collect_set(F.struct("uses", "shingle"))).alias("shared")).join(classes.select("set", "n"), "set")
    sets = materialize(spark, sets.where(F.size("shared") >= _least(F.col("n"), percent)), "sets")

    alone = F.col("n") - F.size("shared")
    first = F.slice("shared", F.lit(1), (F.col("n") - _least(F.col("n"), percent) + 1 - alone).cast("int"))
    entries = materialize(spark, sets.select("set", "n", alone.alias("alone"), F.explode(first["shingle"]).alias("shingle")), "entries")
    total = entries.count()
    leaders = entries.groupBy("shingle").agg(F.count("*").alias("members"), F.min(F.struct(F.col("alone") / F.col("n"), "set", "n")).alias("leader"))
    leaders = leaders.where("members > 1").select("shingle", "members", F.col("leader.set").alias("leader"), F.col("leader.n").alias("leader_n"))
    pairs = look_up(entries, leaders, "shingle", "members", total).where(F.col("set") != F.col("leader"))
    alike = F.least("n", "leader_n") * 100 >= F.greatest("n", "leader_n") * percent
    pairs = materialize(spark, pairs.where(alike).select("leader", "leader_n", "set", "n").distinct(), "pairs")
    links = materialize(spark, _led_links(pairs, sets, percent), "led-links")

    led = connected_components(links).select(F.col("node").alias("set"), "root")
    entries = entries.join(led, "set", "left").select("shingle", "set", "n", F.coalesce("root", "set").alias("root"))
    links = links.union(_remaining_links(materialize(spark, entries, "entries"), sets, total, percent, block_sets))
    roots = connected_components(links).select(F.col("node").alias("set"), "root")

    grouped = materialize(spark, classes.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set")), "grouped")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("sets"))
    named = look_up(grouped.select("set", "copies", "root"), smallest, "root", "sets", grouped.count())
    placed = look_up(members.where("set IS NOT NULL"), named.select("set", "copies", "component_id"), "set", "copies", members.count())
    result = placed.select("key", "n", "component_id").union(members.where("set IS NULL").select("key", "n", "key"))
    return result.toDF(key, "n_shingles", "component_id")
