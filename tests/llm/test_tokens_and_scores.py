"""Token files against whole encoding, and the language model against plain sums."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import brute
import numpy as np
import pytest
import support
from pyspark.sql import functions as F
from test_bpe import ODD_TEXTS
from tokenizers import Tokenizer

from varlake.llm import language_model, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACED = ["a  b   c \n\n  d\xa0  e\x1c f!\x1d! \x85 g   h  ", "\n", "tail   ", "it's  'we'll  x"]


def test_token_files_hold_the_corpus_in_order(spark, documents, workdir):
    made = documents([*enumerate([*ODD_TEXTS, *SPACED], start=5), (None, "no key"), (5, None)], partitions=5)
    odd = spark.read.parquet(f"{support.data_dir('odd')}/documents.parquet")
    whole = Tokenizer.from_file(TOKENIZER)
    for name, docs in (("made", made), ("odd", odd), ("none", made.where("doc_id < 0"))):
        path = f"{workdir}/{name}"
        token_files.write_token_files(docs.withColumn("ids", F.lit("theirs")), path, TOKENIZER, end_id=2)
        found = token_files.with_checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
        texts = docs.select("doc_id", "text").collect()
        expected = []
        for r in texts:
            ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
            expected.append((r.doc_id, len(ids), zlib.crc32(ids.tobytes())))
        assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(expected)
        keys = [-1 if r.doc_id is None else r.doc_id for r in found]
        assert keys == sorted(keys)
        assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found]).tolist()][: len(found)]


def test_new_words_are_encoded_together():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read(), memory=50)
    whole, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.append(len(texts))
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    plain = " ".join(f"word{k}é, it's" for k in range(900))
    texts = [plain, f"{plain} \u0120x", *ODD_TEXTS, *SPACED, "a \n b", " \nx\n", "x\n", "<|endoftext|> <|endoftext|>x  "]
    for text in texts:
        found = np.frombuffer(encoder.encode([text or ""])[0], dtype=np.int32)
        assert found.tolist() == whole.encode(text or "", add_special_tokens=False).ids, text
        if text is plain:
            assert sum(given) < 10


def held(row):
    return row % 5 == 2


@pytest.fixture(scope="module")
def scored(spark, documents):
    texts = ["the cat sat on the mat", "The dog sat", None, "", "the cat\nsaw the unheard of", "dog dog dog", "the cat sat on the hat", "É é"] * 3
    docs = documents([*enumerate(texts), (0, texts[0])])
    rows = language_model.score_documents(docs.withColumn("word", F.lit(1)), F.col("doc_id") % 5 == 2, block_docs=3, part_tokens=20).collect()
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], rows


def test_base_scores_match_plain_sums(scored):
    docs, rows = scored
    tokens = {text: [w.lower() if w.isascii() else w for w in brute.words(text)] + ["\n"] for _, text in docs}
    counts = Counter(w for k, text in docs if not held(k) for w in tokens[text])
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for k, text in docs:
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[text])
        expected[k, held(k), len(tokens[text]), sum(counts[w] > 0 for w in tokens[text]), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score <= 0 for r in rows)


def automaton(texts):
    """Probability of a word after another, by plain counts of all neighbours in ``texts``, and the words."""
    pairs = Counter(pair for t in texts for pair in zip(["\n", *t], t))
    counts, followers = Counter(w for t in texts for w in t), Counter(first for first, _ in pairs)
    total, once, twice = sum(counts.values()), *(list(counts.values()).count(k) for k in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def after(first, second):
        root = (counts[second] - discount if second in counts else discount * len(counts)) / total
        if first not in counts:
            return root
        return (max(pairs[first, second] - 0.5, 0) + 0.5 * followers[first] * root) / counts[first]

    return after, counts


def lower_words(text):
    return [w.lower() if w.isascii() else w for w in brute.words(text)] + ["\n"]


def path_score(after, words):
    return sum(math.log10(after(*pair)) for pair in zip(["\n", *words], words))


def test_scores_use_every_pair_of_neighbours(scored):
    docs, rows = scored
    after, _ = automaton([lower_words(text) for k, text in docs if not held(k)])
    assert Counter((r.doc_id, round(r.score, 6)) for r in rows) == Counter((k, round(path_score(after, lower_words(text)), 6)) for k, text in docs)


def test_pairs_of_rare_words_count_in_a_large_vocabulary(documents):
    # Made-up words: 3000 of them, each always followed by the same other one.
    texts = [f"left{i} right{i}" for i in range(3000)] * 2
    docs = documents([*enumerate(texts), (-1, "left7 right7"), (-2, "left7 right8")])
    rows = language_model.score_documents(docs, F.col("doc_id") < 0, block_docs=700, part_tokens=2000).collect()
    after, _ = automaton([lower_words(t) for t in texts])
    found = {r.doc_id: r.score for r in rows}
    assert len(rows) == len(texts) + 2 and found[-1] > found[-2] + 2
    for k, text in ((-1, "left7 right7"), (-2, "left7 right8"), (5, texts[5])):
        assert math.isclose(found[k], path_score(after, lower_words(text)), rel_tol=1e-9)


def test_arcs_and_failures_of_every_state_sum_to_one():
    texts = [[*t.split(), "\n"] for t in ("a b a c a b d", "b a b", "e f g a b", "a c")]
    pairs = Counter(pair for t in texts for pair in zip(["\n", *t], t))
    counts = Counter(w for t in texts for w in t)
    seen = np.array([*counts.values(), 0])  # the last stands for all unknown words
    weights = language_model.Weights(sum(counts.values()), len(counts), *(list(counts.values()).count(k) for k in (1, 2)))
    root = weights.root(seen)
    assert math.isclose(root.sum(), 1)
    for word, n in counts.items():
        following = np.array([*(pairs[word, w] for w in counts), 0])
        arcs = weights.arc(following, np.full(len(seen), n), np.full(len(seen), (following > 0).sum()), root)
        assert following.any() and math.isclose(arcs.sum(), 1)


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    docs = spark.read.parquet(f"{support.data_dir('sf0.01')}/documents.parquet")
    rows = language_model.score_documents(docs, F.col("doc_id") % 7 == 2).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]


def test_no_training_texts(documents):
    docs = documents([(1, "a b"), (2, None)])
    rows = language_model.score_documents(docs, F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens, r.score) for r in rows] == [(0, 0, 0.0)] * 2
    assert language_model.score_documents(docs.where("doc_id > 5"), F.lit(False)).count() == 0
