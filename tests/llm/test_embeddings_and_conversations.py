"""Whitening and the conversation trie, against plain versions. All vectors and chat turns here are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from varlake.llm.bidiagonal import leading_directions
from varlake.llm.conversation_trie import TURNS, digested_turns, prefix_trie
from varlake.llm.lookup import look_up
from varlake.llm.whitening import whiten

NORMAL = np.random.default_rng(3).normal
TURN_COLUMNS = "conv_id bigint, turn bigint, role string, text string, depth string"


@pytest.mark.parametrize(
    "matrix",
    [NORMAL(size=(40, 40)), np.eye(5), np.zeros((4, 4)), np.array([[3.0]]), np.diag([5.0, 5.0, 5.0 - 1e-9, 1.0, 0.0]),
     np.outer(NORMAL(size=6), NORMAL(size=6)), np.triu(NORMAL(size=(20, 20))) * np.logspace(0, -12, 20)],
    ids=["plain", "identity", "zero", "single", "close", "rank-one", "graded"],
)
def test_directions_match_a_full_decomposition(matrix):
    squares, vectors = leading_directions(matrix, 4)
    values = np.linalg.svd(matrix, compute_uv=False)
    count = min(4, np.linalg.matrix_rank(matrix))
    assert np.allclose(np.sqrt(squares), values[:count], rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * squares, atol=1e-12 * max(values[0] ** 2, 1e-300))


def whitened(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component string").repartition(5)
    return whiten(frame, **options).collect()


def test_whitening_matches_a_plain_version(spark):
    vectors = NORMAL(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1]
    vectors[200:] = vectors[7]  # a third of all rows are copies
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = whitened(spark, rows)
    x = np.floor(256 * vectors).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in range(300) for c in (1, 2, 3, 4)]
    signs = np.sign(expected[0])
    for r in found:
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum() and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
    first = {r.component: np.sign(r.whitened) for r in found if r.vec_id == 0}
    assert all(r.whitened * first[r.component] == pytest.approx(expected[r.vec_id, r.component - 1] * signs[r.component - 1], abs=1e-9) for r in found)


def test_whitening_of_tables_without_variance_or_with_large_numbers(spark):
    assert whitened(spark, [(1, None, None)]) == whitened(spark, [(1, [0.5, 1.0], None), (2, [0.5, 1.0], None)]) == []
    line = whitened(spark, [(i, [float(i), 2.0 * i], None) for i in range(5)])
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)
    large = whitened(spark, [(i, [1e15 * (-1) ** i, float(i)], None) for i in range(4)])
    assert {r.deviation for r in large} == {None} and all(abs(r.whitened) < 3 for r in large)


def nodes_of(conversations):
    """(smallest key, depth) of every opening: parent, members, children, leaves, saved bytes and the digest of those that end."""
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    found = {}
    for node, keys in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[: len(m)] == m and len(o) > len(m) for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(k) for k in sorted(keys) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(keys), len(node)] = (parent, len(keys), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return found


def test_trie_matches_a_plain_version(spark):
    rng = random.Random(4)
    rows = []
    for key in [*range(-20, 100), 10**12, 10**12 + 70_000]:
        for turn in range(rng.choice([1, 2, 3, 5])):
            text = rng.choice(["héllo", "yes", "", None]) if turn or rng.random() < 0.5 else "the same start"
            rows.append((key, turn if turn else None, rng.choice(["user", None]), text, "a clashing column"))
    rows += [rows[0], rows[0], (None, 1, "user", "belongs to no conversation", None)]
    conversations = defaultdict(list)
    for key, turn, role, text, _ in rows:
        if key is not None:
            conversations[key].append((turn is not None, turn or 0, role or "", text or ""))
    plain = {key: [t[2:] for t in sorted(turns)] for key, turns in conversations.items()}
    plain[500] = []
    turns = digested_turns(spark.createDataFrame(rows, TURN_COLUMNS).repartition(7))
    empty = spark.createDataFrame([(500, None)], f"conv_id bigint, turns {TURNS}")
    found = prefix_trie(turns.union(empty)).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == nodes_of(plain) and len(found) == len(nodes_of(plain))


def test_trie_of_one_long_conversation_and_of_none(spark):
    rows = spark.range(3000).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "'x' AS text", "'' AS depth")
    found = prefix_trie(digested_turns(rows))
    assert found.selectExpr("count(*)", "max(depth)", "sum(n_leaves)", "sum(saved_tokens)").first()[:] == (3001, 3000, 3001, 0)
    assert prefix_trie(digested_turns(rows.where("turn < 0"))).count() == 0


def test_busy_keys_find_their_row_like_others(spark):
    rows = spark.range(1000).selectExpr("id", "IF(id < 600, 0, id) AS key")
    table = rows.groupBy("key").count().selectExpr("key", "key * 2 AS twice", "count AS uses")
    found = look_up(rows, table, "key", "uses", 1000, busy_keys=10)
    assert found.selectExpr("count(*)", "sum(twice)", "count(distinct id)").first()[:] == (1000, sum(2 * k for k in range(600, 1000)), 1000)
