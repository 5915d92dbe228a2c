"""The similarity join against a plain version. All texts are made up."""

from __future__ import annotations

import random

import brute
import pytest

from varlake.llm.shingle_join import similar_documents

RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("abcdeéß", k=RNG.randint(2, 6))) for _ in range(4000)]


def prose(n):
    return RNG.choices(VOCABULARY, k=n)


def edited(words, edits, cut=0):
    words = words[: len(words) - cut]
    for at in RNG.sample(range(len(words)), edits):
        words[at] = RNG.choice(VOCABULARY)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Near copies at all distances around the limit, chains of them, shared passages, and odd rows."""
    base, passage, long = prose(120), prose(60), prose(8000)
    found = [edited(base, RNG.randint(0, 4), RNG.choice([0, 0, 5, 12, 18])) for _ in range(60)]
    found += [" ".join(base[3 * k : 3 * k + 60]) for k in range(20)]  # each overlaps the next
    found += [" ".join(prose(RNG.randint(0, 20)) + passage + prose(RNG.randint(0, 20))) for _ in range(40)]
    found += [" ".join(long), edited(long, 50), edited(long, 400)]
    found += [None, "", " \n\x0b", None, "One two", "one TWO\n", "one two three", "a b c d", "a b c d", "x " * 300, "x " * 5, "É b c d e", "é b c d e"]
    return found + [found[0]] * 70


@pytest.mark.parametrize("limits", [{}, {"part_shingles": 300, "block_sets": 5}], ids=["usual", "small"])
def test_groups_match_a_plain_version(spark, documents, texts, limits):
    found = similar_documents(documents(list(enumerate(texts)), 6), **limits)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    expected = brute.similar_groups(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == dict(enumerate(expected))


def test_other_settings_and_repeated_keys(spark, documents, texts):
    found = similar_documents(documents(list(enumerate(texts[:120]))), words=2, percent=60).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == dict(enumerate(brute.similar_groups(texts[:120], 2, 60)))
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (3, None), (3, None)]
    found = sorted(tuple(r) for r in similar_documents(documents(rows).withColumnRenamed("lang", "set")).fillna(-1).collect())
    assert found == [(-1, 3, 7), (3, 0, 3), (3, 0, 3), (7, 3, 7), (7, 3, 7)]


def test_no_documents_give_no_groups(documents):
    assert similar_documents(documents([(1, "x")]).where("doc_id > 1")).count() == 0
