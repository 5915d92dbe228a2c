"""The jobs over whole tables, column by column, and the corpus pipeline. Expected values come from plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter

import brute
import numpy as np
import pytest
import support
from tokenizers import Tokenizer

import corpus_pipeline
from varlake.llm import jobs


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    """Every text of the table with NULLs and odd rows, by id."""
    return {r.doc_id: r.text for r in spark.read.parquet(f"{support.data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()}


def rows(spark, job, *columns):
    return {r[0]: tuple(r)[1:] for r in job(spark, support.data_dir("odd")).select(*columns).collect()}


def test_quality_verdicts(spark, texts):
    found = rows(spark, jobs.quality_verdicts, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {k: v[:6] for k, v in found.items()} == {k: brute.quality(t) for k, t in texts.items()}
    assert not any(kept and failed for *_, failed, kept in found.values())


def test_repeated_passage_removal(spark, texts):
    expected = {k: (n, n - len(kept), sha256(" ".join(kept))) for k, (n, kept) in zip(texts, brute.without_repeats(texts.values()))}
    assert rows(spark, jobs.repeated_passage_removal, "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_simhash_groups(spark, texts):
    found = rows(spark, jobs.simhash_groups, "doc_id", "fingerprint", "component_id")
    prints = {k: brute.simhash(t) for k, t in texts.items()}
    assert {k: int(f, 16) for k, (f, _) in found.items()} == prints and all(len(f) == 16 for f, _ in found.values())
    assert {k: c for k, (_, c) in found.items()} == brute.groups(prints)


def test_similar_document_groups(spark, texts):
    keys = sorted(texts)
    expected = {keys[k]: (n, keys[root]) for k, (n, root) in enumerate(brute.similar_groups([texts[k] for k in keys]))}
    assert rows(spark, jobs.similar_document_groups, "doc_id", "n_shingles", "component_id") == expected


def test_bpe_round_trip(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {}
    for key, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[key] = (len(ids), sha256(" ".join(map(str, ids))), sha256(tokenizer.decode(ids, skip_special_tokens=False)))
    assert rows(spark, jobs.bpe_round_trip, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_token_file_contents(spark, texts):
    tokenizer, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, {}
    for key in sorted(texts):
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        expected[key] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows(spark, jobs.token_file_contents, "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_document_scores(spark, texts):
    tokens = {k: [*brute.words("".join(c.lower() if c.isascii() else c for c in t or "")), None] for k, t in texts.items()}
    held_out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter(w for k, found in tokens.items() if not held_out[k] for w in found)
    total = sum(counts.values())
    found = rows(spark, jobs.document_scores, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for key, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[key][:4] == (held_out[key], len(words), sum(w in counts for w in words), total)
        assert found[key][4] == pytest.approx(base)
    better = [score > base for held, _, _, _, base, score in found.values() if held]
    assert sum(better) > 0.9 * len(better)


def test_pipeline_keeps_clean_texts_and_survives_odd_rows(spark):
    stages = [name for name, _ in corpus_pipeline.STAGES]
    assert stages == ["quality rules", "near-duplicate removal", "repeated passage removal", "benchmark decontamination", "tokenization"]
    folder = support.data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.limit(30))  # repeated rows
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(spark, stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        docs = kept
    tokens = corpus_pipeline.tokenize(spark, docs, folder)
    assert tokens.count() == docs.count()
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
    none = docs.where("doc_id < 0")
    assert all(stage(spark, none, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
