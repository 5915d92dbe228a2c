"""Quality rules for documents, with verdicts on whole hosts.

Each document is measured and tested against fixed rules. A host (the document's source) whose
documents mostly fail is rejected as a whole. Its failure rate is first shrunk towards the rates of
all hosts with a beta prior fitted to them, so that a host with three documents isn't judged on
three coin flips.

Everything runs as Spark SQL expressions. Words are runs of characters other than ASCII white space.
A NULL text has no words and fails; a NULL host is a host of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varlake.sources.scratch import materialize

SPACES = r"[ \x09-\x0D]+"
NOT_SPACE = r"[^ \x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 20
"""Documents with fewer words fail."""
MAX_REPEATED_PERCENT = 30
"""Documents with a larger share of their words in repeated passages fail."""
REPEAT_WINDOW = 8
"""Words in a passage that counts as repeated when it occurs twice in a text."""
MAX_HOST_FAILURE_RATE = 0.8
"""Hosts with a larger shrunk failure rate are rejected with all their documents."""


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs at least twice in ``words``."""
    size = REPEAT_WINDOW
    windows = F.when(
        F.size(words) >= size,
        F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        until_next = F.transform(starts, lambda s, k: F.least(F.lit(size), F.coalesce(F.get(starts, k + 1) - s, F.lit(size))))
        return F.aggregate(until_next, F.lit(0), lambda total, n: total + n)

    def repeats(pairs: Column) -> Column:
        same = lambda p, k: (F.get(pairs, k - 1)["hash"] == p["hash"]) | (F.get(pairs, k + 1)["hash"] == p["hash"])
        starts = F.transform(F.filter(pairs, lambda p, k: F.coalesce(same(p, k), F.lit(False))), lambda p: p["start"])
        return _let(F.sort_array(starts), covered)

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("start"))))
        # sorting is only worth its cost where some window does repeat
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(pairs, repeats))

    return _let(windows, count)


def measures(text: Column) -> Column:
    """A struct of a text's measures and whether it fails the rules: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (words in 8-word windows found twice or more) and ``base_failed``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*[m[f].alias(f) for f in fields], failed.alias("base_failed"))

    return _let(_let(F.array_remove(F.split(text, SPACES), ""), measured), judged)


def host_verdicts(failures: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Judges hosts from ``failures`` (``host``, ``failed``), one row per document.

    Returns ``host``, ``n_docs``, ``n_failed``, ``failure_rate`` (shrunk) and ``rejected``. The beta
    prior takes its mean and variance from the hosts' own rates (method of moments). Where all
    hosts have one rate the prior outweighs any count, and that rate is the answer for each.
    """
    hosts = failures.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance")).first()
    mean, variance = prior["mean"] or 0.0, prior["variance"] or 0.0
    if variance > 0:
        weight = max(mean * (1 - mean) / variance - 1, 0.0)
        shrunk = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    else:
        shrunk = F.lit(mean)
    return hosts.withColumn("failure_rate", shrunk).withColumn("rejected", F.col("failure_rate") > max_failure_rate)


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", into: str = "quality",
                    keep_text: bool = True, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``docs`` with a struct column ``into``: the measures of :func:`measures`,
    ``host_failure_rate`` and ``kept``, which is false for documents that fail the rules or whose
    host is rejected.

    The measured rows are written once to the checkpoint folder; hosts are judged from there, and
    their verdicts joined back. ``keep_text=False`` leaves the text out of the result. One row comes
    back for each row given, repeated ones included.
    """
    spark = docs.sparkSession
    measured = docs.withColumn(into, measures(F.col(text)))
    measured = materialize(spark, measured if keep_text else measured.drop(text), "measured")
    failures = measured.select(F.col(host).alias("host"), F.col(f"{into}.base_failed").alias("failed"))
    verdicts = materialize(spark, host_verdicts(failures, max_failure_rate), "hosts").alias("verdicts")
    joined = measured.alias("docs").join(verdicts, F.col(f"docs.{host}").eqNullSafe(F.col("verdicts.host")), "left")
    judged = F.col(f"docs.{into}").withField("host_failure_rate", F.col("verdicts.failure_rate"))
    judged = judged.withField("kept", ~F.col(f"docs.{into}.base_failed") & ~F.col("verdicts.rejected"))
    return joined.select(*[F.col(f"docs.`{c}`") for c in measured.columns if c != into], judged.alias(into))
