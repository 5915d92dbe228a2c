"""Block and allow lists for URLs, held as cascades of Bloom filters.

A list's rule is a host and a path, written together (``example.net/en/``). It fits the URLs of that
host and its subdomains whose path starts with the rule's. Each URL yields its candidate keys: every
host suffix with every path prefix of a length that the lists use. A key is looked up in a cascade
that is exact for all keys of the corpus:

- level 1 encodes the listed keys;
- level 2 encodes the keys of the corpus that level 1 takes for listed, but aren't;
- level 3 encodes the listed keys that level 2 takes for unlisted; and so on until a level makes no
  mistake.

The first level that doesn't know a key decides: an odd level says it isn't listed, an even one that
it is. Filters are sized by the keys they encode, so URLs are judged in one pass that joins nothing.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varlake.sources.scratch import materialize

BITS_PER_KEY = 8
HASHES = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case. Empty for NULL or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every key under which a rule for this URL could be listed, longest first."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(labels, lambda _, k: F.array_join(F.slice(labels, k + 1, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)).cast("array<int>"), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(lengths, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))
    ordered = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), asc=False)
    return F.transform(ordered, lambda x: x["key"])


def _places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + k)), F.lit(bits)) for k in range(HASHES)]


@dataclass
class Level:
    """One Bloom filter: ``words``, a one-row table with its bits as an array of longs."""

    number: int
    bits: int
    words: DataFrame

    def knows(self, key: Column, words: Column) -> Column:
        found = [F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), p.bitwiseAND(F.lit(63)).cast("int")) == 1 for p in _places(key, self.number, self.bits)]
        return found[0] & found[1] & found[2]


def _bits_per_key(listed: int, others: int) -> int:
    """Bits with which a filter of ``listed`` keys mistakes about as many of ``others`` at most."""
    mistakes = listed / max(others, listed)
    return max(BITS_PER_KEY, math.ceil(HASHES / -math.log1p(-min(mistakes ** (1 / HASHES), 0.5))))


def _level(keys: DataFrame, number: int, count: int, bits_per_key: int = BITS_PER_KEY) -> Level:
    """The filter of ``count`` distinct keys (``key``)."""
    spark = keys.sparkSession
    size = count * bits_per_key // 64 + 1
    places = keys.select(F.explode(F.array(*_places(F.col("key"), number, 64 * size))).alias("place"))
    ones = places.selectExpr("shiftright(place, 6) AS word", "shiftleft(1L, CAST(place & 63 AS INT)) AS bits")
    words = ones.union(spark.range(size).selectExpr("id AS word", "0L AS bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    row = words.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words"))
    return Level(number, 64 * size, materialize(spark, row, "filter"))


class Cascade:
    """Exact membership in ``listed`` (``key``) for every key of ``universe`` (``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        spark = listed.sparkSession
        ours = materialize(spark, listed.select("key").where("key IS NOT NULL").distinct(), "listed")
        self.levels: list[Level] = []
        theirs = None
        while count := ours.count():
            others = 0 if self.levels else universe.agg(F.approx_count_distinct("key")).first()[0]
            level = _level(ours, len(self.levels) + 1, count, _bits_per_key(count, others))
            self.levels.append(level)
            if theirs is None:
                # keys repeat a great deal, so they are told apart only once the filter has passed them
                passed = universe.where(self._known(level)).select("key").distinct().withColumn("listed", F.lit(False))
                both = passed.union(ours.withColumn("listed", F.lit(True)))
                mistaken = both.groupBy("key").agg(F.bool_or("listed").alias("listed")).where("NOT listed").select("key")
            else:
                mistaken = theirs.where(self._known(level))
            ours, theirs = materialize(spark, mistaken, "mistaken"), ours

    @staticmethod
    def _known(level: Level) -> Column:
        return level.knows(F.col("key"), level.words.scalar())

    def filters(self) -> Column:
        """The bits of all levels, for :meth:`listed_among`: a struct that every row refers to."""
        return F.struct(F.lit(0).alias("level0"), *[level.words.scalar().alias(f"level{level.number}") for level in self.levels])

    def listed_among(self, keys: Column, filters: Column) -> Column:
        """Those of an array of keys that are listed, in order."""

        def listed(key: Column, filters: Column) -> Column:
            answer = F.lit(len(self.levels) % 2 == 1)
            for level in reversed(self.levels):
                unknown = ~level.knows(key, filters[f"level{level.number}"])
                answer = F.when(unknown, F.lit(level.number % 2 == 0)).otherwise(answer)
            return answer

        return F.transform(F.array(filters), lambda bits: F.filter(keys, lambda key: listed(key, bits)))[0]


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest fitting rule decides; one listed
    both ways blocks. URLs that no rule fits are allowed, with a NULL rule. One row comes back for
    each given; columns of ``pages`` with one of the four names give way to the new ones.
    """
    made = ("host", "path", "rule", "verdict")
    rules = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict").where("key IS NOT NULL")
    lengths = sorted(r.n for r in rules.select("n").distinct().collect())
    others = [c for c in pages.columns if c not in made]
    rest = F.struct(F.lit(True).alias("row"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others)]).alias("rest")
    read = pages.select(rest, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keys = read.select("host", "path").distinct().select(F.explode(candidate_keys(F.col("host"), F.col("path"), lengths)).alias("key"))
    blocked, allowed = (Cascade(rules.where(F.col("verdict") == v), keys) for v in ("block", "allow"))
    keyed = read.select("*", candidate_keys(F.col("host"), F.col("path"), lengths).alias("keys"), blocked.filters().alias("blocked"), allowed.filters().alias("allowed"))
    first = lambda cascade, bits: F.get(cascade.listed_among(F.col("keys"), F.col(bits)), F.lit(0))
    fitting = keyed.select("rest", "host", "path", first(blocked, "blocked").alias("block"), first(allowed, "allowed").alias("allow"))
    length = lambda c: F.coalesce(F.length(c), F.lit(-1))
    blocks = F.col("block").isNotNull() & (length("block") >= length("allow"))
    return fitting.select(
        *[F.col(f"rest.c{k}").alias(c) for k, c in enumerate(others)], "host", "path",
        F.when(blocks, F.col("block")).otherwise(F.col("allow")).alias("rule"), F.when(blocks, "block").otherwise("allow").alias("verdict"),
    )
