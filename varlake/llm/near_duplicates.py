"""Near-duplicate documents by SimHash.

A text's fingerprint is 64 bits over its word shingles. Two texts are linked when their
fingerprints differ in at most three bits; linked texts form groups.

Candidates come from an inverted index over the fingerprint's eight byte positions. Three differing
bits touch at most three bytes, so linked fingerprints share at least five of eight. The index is
keyed by four byte positions at a time: the 14 quadruples below are chosen so that any five
positions contain one of them, hence every link shares a key. For each candidate pair the shared
bytes are counted, pairs with fewer than five go, and the differing bits of the rest are counted.

Identical texts share one fingerprint and are one entry of the index. Keys with many fingerprints
don't compare all their pairs; see :func:`_crowded_links`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from varlake.llm.components import connected_components
from varlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
MIN_SHARED_BYTES = 8 - MAX_BITS
QUADRUPLES = [q for q in combinations(range(8), 4) if (q[0] ^ q[1] ^ q[2] ^ q[3]) == 0]
"""Four byte positions each: those that XOR to zero. Any three of the eight positions are completed
by exactly one of them, and their complements belong to them too."""
CROWDED = 400
"""Fingerprints under one key from which on neighbours are looked up instead of compared in pairs."""


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text: a bit is set if it is set in over half the hashes of the
    text's shingles. Letters A-Z count as lower case. A text without words has fingerprint zero."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = zip(*[tokens[k:] for k in range(words)]) if len(tokens) >= words else [tokens]
    hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """The columns of ``docs`` but for ``text``, and each text's fingerprint as a long (NULL text: zero)."""
    others = [c for c in docs.columns if c not in (text, into)]
    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField(into, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(others)).cast(pa.binary())
            bits = np.fromiter((fingerprint(t.as_py() or b"") for t in texts), dtype="<u8", count=len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits.view("<i8"))], names=[*others, into])

    return docs.select(*[F.col(f"`{c}`") for c in others], F.col(text).cast("string")).mapInArrow(run, schema)


def _shared_bytes(a: Column, b: Column) -> Column:
    differing = a.bitwiseXOR(b)
    same = [F.when(F.shiftrightunsigned(differing, 8 * k).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0) for k in range(8)]
    return sum(same[1:], same[0])


def _mask(positions) -> int:
    """The bits of some byte positions, as a signed long."""
    return int(np.array(sum(255 << 8 * p for p in positions), dtype="<u8").view("<i8"))


def _flips(count: int, positions) -> list[int]:
    """XOR masks that flip ``count`` bits within some byte positions."""
    bits = [8 * p + k for p in positions for k in range(8)]
    masks = [sum(1 << b for b in flipped) for flipped in combinations(bits, count)]
    return np.array(masks, dtype="<u8").view("<i8").tolist()


def _crowded_links(crowded: DataFrame) -> DataFrame:
    """Links among the fingerprints under crowded keys (``quad``, ``key``, ``fp``), without comparing pairs.

    Fingerprints that differ in at most three bits have a value between them that is at most one bit
    from one and at most two bits from the other. Every fingerprint names the values within two
    bits, flipping only bits outside the key. At each value, one fingerprint that is within one bit
    is linked to all others named there. No value can gather more than 529 fingerprints.
    """
    flips = []
    for q, quad in enumerate(QUADRUPLES):
        free = [p for p in range(8) if p not in quad]
        flips.append((q, _flips(0, free) + _flips(1, free), _flips(2, free)))
    masks = crowded.sparkSession.createDataFrame(flips, "quad int, near array<bigint>, far array<bigint>")
    named = crowded.join(F.broadcast(masks), "quad")
    near = named.select("fp", "quad", F.explode("near").alias("flip"), F.lit(True).alias("close"))
    far = named.select("fp", "quad", F.explode("far").alias("flip"), F.lit(False).alias("close"))
    values = near.union(far).withColumn("value", F.col("fp").bitwiseXOR(F.col("flip")))
    around = values.groupBy("quad", "value").agg(
        F.min(F.when(F.col("close"), F.col("fp"))).alias("centre"), F.collect_set("fp").alias("fps")
    )
    return around.where("centre IS NOT NULL AND size(fps) > 1").select(F.explode("fps").alias("a"), F.col("centre").alias("b")).where("a <> b").distinct()


def links(fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (``fp``) at most three bits apart; enough of them
    to connect all that are linked, directly or through others."""
    spark = fingerprints.sparkSession
    keys = [F.struct(F.lit(q).alias("quad"), F.col("fp").bitwiseAND(F.lit(_mask(quad))).alias("key")) for q, quad in enumerate(QUADRUPLES)]
    index = fingerprints.select("fp", F.explode(F.array(*keys)).alias("at")).select("fp", "at.quad", "at.key")
    sizes = index.groupBy("quad", "key").agg(F.count("*").alias("n")).where("n > 1")
    index = materialize(spark, index.join(sizes, ["quad", "key"]), "index")
    sparse = index.where(F.col("n") <= crowded)
    pairs = sparse.alias("x").join(sparse.alias("y"), ["quad", "key"]).where("x.fp < y.fp").select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
    close = pairs.where((_shared_bytes(F.col("a"), F.col("b")) >= MIN_SHARED_BYTES) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    return close.union(_crowded_links(index.where(F.col("n") > crowded).select("quad", "key", "fp"))).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id``, the smallest key in the document's group.

    One row per row of ``docs``; repeated rows fall into one group. Documents without words have
    fingerprint zero and are linked like others. A NULL key is never a group's smallest unless it
    has no other.
    """
    spark = docs.sparkSession
    prints = materialize(spark, with_fingerprints(docs.select(key, text), text), "fingerprints")
    owners = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(key).alias("first"))
    owners = materialize(spark, owners, "owners")
    roots = connected_components(links(owners.select("fp")))
    members = owners.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    members = materialize(spark, members, "members")
    groups = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(groups, "root").select("fp", "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("fp")).select(key, "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest key.

    Of rows that repeat a key and text one stays; texts that share a key stay or go together. Rows
    without a key can't be told apart and all stay.
    """
    spark = docs.sparkSession
    groups = near_duplicate_groups(docs.where(F.col(key).isNotNull()), key, text)
    keys = groups.groupBy(key).agg(F.count("*").alias("_rows"), F.max(F.col(key) == F.col("component_id")).alias("_first"))
    kept = materialize(spark, keys.where("_first").select(key, "_rows"), "kept")
    # merged at every size, so that what a small corpus needs tells what a large one will
    once, repeated = (docs.join(kept.where(which).select(key).hint("merge"), key, "left_semi") for which in ("_rows = 1", "_rows > 1"))
    every = once.union(repeated.dropDuplicates([key, text]))
    return every.select(*[F.col(f"`{c}`") for c in docs.columns]).union(docs.where(F.col(key).isNull()))
