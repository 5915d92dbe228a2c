"""Chunked encoding equals encoding whole texts, for tokenizers that look across white space too."""

from __future__ import annotations

import os
import random

import pytest
import support
from tokenizers import Tokenizer

from varlake.llm import bpe

ODD_TEXTS = [None, "", " ", "\n\n  a  b\n \n c", "It's THE end<|endoftext|>now <|startoftext|>", "é ́x \xa0 y", "日本語 テキスト" * 40,
             "word " * 500, "a" * 5000, "tabs\t\tand   runs    of spaces " * 30, "ΑΣ Σ ΟΔΟΣ", "1 234 5,6 " * 60]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_text_equal_whole_encoding(spark, documents, name):
    path = tokenizer(name)
    whole = Tokenizer.from_file(path)
    odd = spark.read.parquet(f"{support.data_dir('odd')}/documents.parquet").select("doc_id", "text")
    made = documents([*enumerate(ODD_TEXTS), (0, None)]).select("doc_id", "text")
    for docs in (made, odd, made.where("doc_id < 0")):
        rows = bpe.encode_and_decode(docs.selectExpr("*", "text AS copy", "'theirs' AS ids"), path).collect()
        assert len(rows) == docs.count()
        for row in rows:
            ids = whole.encode(row.copy or "", add_special_tokens=False).ids
            assert row.ids == ids and row.decoded == whole.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cuts_in_bad_places_are_repaired(monkeypatch, name):
    path = tokenizer(name)
    whole, rng = Tokenizer.from_file(path), random.Random(2)

    def anywhere(text, mean_words):
        points = sorted({0, len(text), *(rng.randrange(len(text) + 1) for _ in range(len(text) // 5))})
        return [text[a:b] for a, b in zip(points, points[1:])]

    monkeypatch.setattr(bpe, "chunks", anywhere)
    encoder = bpe.ChunkEncoder(open(path, encoding="utf-8").read())
    texts = ["The quick  brown fox isn't\n\n here, it's 1234 miles away. " * 3, "unbelievable"]
    assert [x.tolist() for x in encoder.encode([t.encode() for t in texts])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_shared_passages_fall_into_the_same_chunks():
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = " ".join(word() for _ in range(5000))
    first, second = (set(bpe.chunks(f"{' '.join(word() for _ in range(n))} {passage}".encode())) for n in (10, 333))
    assert len(first & second) >= 0.8 * min(len(first), len(second)) > 5
    assert b"".join(bpe.chunks(passage.encode())) == passage.encode()
