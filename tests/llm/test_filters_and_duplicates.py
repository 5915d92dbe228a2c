"""Quality rules, near duplicates, repeated passages and decontamination, against plain versions."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import brute
import pytest
import support
from pyspark.sql import functions as F

from varlake.llm import decontamination, near_duplicates, quality_rules, repeated_passages
from varlake.llm.components import connected_components

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdeé", k=RNG.randint(1, 7))) for _ in range(3000)]


def prose(n, rng=RNG):
    return " ".join(rng.choices(VOCABULARY, k=n))


SHARED = prose(60)
ODD_TEXTS = [None, "", " \n\t ", "one", "One two", "a\x0bb\x0cc\xa0d", "é" * 50, SHARED, SHARED, SHARED.upper(), prose(9000),
             "x " * 400, "line one\nline one\n\nline one \n", "a # $ <b> |" * 9, prose(30) + "\n" + SHARED + " " + prose(40),
             SHARED + " " + SHARED, prose(34), prose(35)]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(ODD_TEXTS)) + [(100 + i, prose(n)) for i, n in enumerate((3, 19, 20, 21, 50, 80))]


def odd_documents(spark):
    return spark.read.parquet(f"{support.data_dir('odd')}/documents.parquet")


def test_measures_match_plain_version(spark, documents, rows):
    made = documents(rows).select("doc_id", "text")
    for docs in (made, odd_documents(spark).select("doc_id", "text")):
        for row in docs.select("text", quality_rules.measures(F.col("text")).alias("m")).collect():
            assert tuple(row.m) == brute.quality(row.text), row.text


def test_hosts_that_mostly_fail_are_rejected(documents):
    rows = [(i, "short", "bad.example") for i in range(40)] + [(40, prose(50), "bad.example"), (41, prose(50), None), (42, None, None)]
    rows += [(100 + i, prose(50), f"good{i % 5}.example") for i in range(60)] + [(200, "short", "new.example")]
    judged = quality_rules.judge_documents(documents(rows).withColumn("kept", F.lit("theirs")))
    kept = {r.doc_id for r in judged.where("quality.kept").collect()}
    assert kept == {41} | set(range(100, 160))
    assert judged.count() == len(rows) and set(r.kept for r in judged.select("kept").collect()) == {"theirs"}
    rates = {r.source: r.rate for r in judged.selectExpr("source", "quality.host_failure_rate AS rate").collect()}
    assert 0.5 < rates["new.example"] < 1.0  # one failure is weaker evidence than forty
    assert rates["new.example"] < rates["bad.example"]


def test_empty_tables_give_empty_results(documents):
    docs = documents([(1, "x")]).where("doc_id > 1")
    assert quality_rules.judge_documents(docs).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert near_duplicates.keep_one_each(docs).count() == 0
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
    items = docs.selectExpr("doc_id AS item_id", "text")
    assert decontamination.contaminated_documents(docs, items).count() == 0
    assert decontamination.without_contaminated(documents([(1, "x")]), items).count() == 1


def test_fingerprints_match_plain_version(spark, rows):
    for _, text in rows:
        assert near_duplicates.fingerprint((text or "").encode()) == brute.simhash(text)


def test_near_duplicate_groups_match_plain_version(spark, documents, rows):
    base = prose(300).split()
    for i in range(25):  # a group of near copies
        words = list(base)
        words[RNG.randrange(300)] = "changed"
        rows = [*rows, (300 + i, " ".join(words))]
    docs = documents(rows)
    expected = brute.groups({k: brute.simhash(t) for k, t in rows})
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == expected
    kept = near_duplicates.keep_one_each(docs.union(docs).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint"))))
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({k: 1 for k in [*set(expected.values()), None]})


def test_other_texts_under_a_repeated_key_stay(documents):
    texts = [prose(60), prose(60), prose(60)]
    kept = near_duplicates.keep_one_each(documents([(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2]), (3, texts[2])]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2])])


@pytest.mark.parametrize("crowded", [400, 2])
def test_links_connect_all_close_fingerprints(spark, crowded):
    rng = random.Random(3)
    prints = set()
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(30):  # a chain that drifts away
            prints.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    signed = {p - (p >> 63 << 64): p for p in prints}
    links = near_duplicates.links(spark.createDataFrame([(s,) for s in signed], "fp bigint"), crowded).collect()
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 3 for r in links)
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame([(r.a, r.b) for r in links], "a bigint, b bigint")).collect()}
    expected = brute.groups({s: s & (1 << 64) - 1 for s in signed})
    assert {s: roots.get(s, s) for s in signed} == expected


def test_long_chains_are_one_component(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(500, 500), (601, 600)], "a bigint, b bigint"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(201)}, 600: 600, 601: 600}


def test_cover_aligns_any_two_positions():
    assert {(a - b) % repeated_passages.PERIOD for a in repeated_passages.COVER for b in repeated_passages.COVER} == set(range(repeated_passages.PERIOD))


def test_repeated_passages_match_plain_version(spark, documents, rows):
    rng = random.Random(11)
    passages = [prose(n, rng) for n in (34, 35, 36, 55, 56, 90)]
    for i in range(60):
        parts = [prose(rng.randint(0, 45), rng), rng.choice(passages), prose(rng.randint(0, 45), rng)]
        rows = [*rows, (400 + i, rng.choice([" ", "\n ", "  "]).join(parts))]
    rows = [*rows, rows[-1]]
    for docs in (documents(rows).withColumn("starts", F.lit(1)), odd_documents(spark)):
        given = docs.select("doc_id", "text").collect()
        expected = Counter((r.doc_id, n, " ".join(kept)) for r, (n, kept) in zip(given, brute.without_repeats([r.text for r in given])))
        cut = repeated_passages.remove_repeated_passages(docs)
        assert cut.columns == [*docs.columns, "n_words", "n_removed"]
        found = cut.collect()
        assert Counter((r.doc_id, r.n_words, " ".join(brute.words(r.text))) for r in found) == expected
        assert all(r.n_removed == r.n_words - len(brute.words(r.text)) for r in found)


def test_passage_removal_shuffles_the_texts_once(documents, rows):
    cut = repeated_passages.remove_repeated_passages(documents(rows))
    cut.collect()
    plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[doc#\d+L?, text#", plan)) == 2  # three reads


def test_tiles_are_longest_first_and_never_overlap():
    rng = random.Random(9)
    for _ in range(300):
        item, doc = (rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 40)) for _ in range(2))
        shared = [(d, i, decontamination.stretch(doc, item, d, i)) for d in range(len(doc)) for i in range(len(item)) if not (d and i and doc[d - 1] == item[i - 1])]
        assert decontamination.tile(shared) == brute.tiles(doc, item, 5), (doc, item)


def test_repetitive_texts_take_little_time(documents, spark):
    items = [(1, " ".join(["same"] * 200)), (2, prose(30))]
    block = decontamination._Block(items)
    started = time.perf_counter()
    assert [m[0] for m in block.matches([b"same"] * 1600, 0.5)] == [1]
    assert time.perf_counter() - started < 0.5


def test_contaminated_documents_are_found_when_reordered(spark, documents):
    passage = prose(40).split()
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "too short"), (9, None), (None, prose(12))], "item_id bigint, text string")
    rows = [(1, prose(50) + " " + " ".join(passage) + " " + prose(50)), (2, " ".join(passage[20:] + ["and"] + passage[:20]).upper()),
            (3, prose(200)), (4, " ".join(passage[:12]) + " " + prose(90)), (5, None), (6, "Too short!"), (None, ", ".join(passage)), (11, "by far too short")]
    docs = documents(rows)
    found = decontamination.contaminated_documents(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.n_tiles) for r in found} == {(1, 7, 1), (2, 7, 2), (None, 7, 1), (6, 8, 1)}
    clean = decontamination.without_contaminated(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 4, 5, 11}
