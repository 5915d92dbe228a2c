"""The operators of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.llm import (
    bpe,
    decontamination,
    html_text,
    language_model,
    near_duplicates,
    quality_rules,
    repeated_passages,
    shingle_join,
    token_files,
    url_filter,
    whitening,
)
from varlake.sources.scratch import scratch_path
from varlake.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the fixed rules, and whether it is kept once its host is judged."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    judged = quality_rules.judge_documents(docs, keep_text=False)
    return judged.select("doc_id", "quality.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items they contain."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.contaminated_documents(docs, read_table(spark, data_dir, "benchmark"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages that repeat in the corpus, and a digest of the words left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeated_passages(docs)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), quality_rules.SPACES, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, tokenizer_path("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest document of its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


# The site rules that page URLs are judged by: host, path and verdict.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and path of every page's URL, the rule that fits it and the verdict."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns each document's place, length and checksum, as read back from them."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.with_checksums(token_files.read_token_files(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(docs, held_out)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones, scaled to unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of shingles of every document and the smallest document of its group of similar ones."""
    return shingle_join.similar_documents(read_table(spark, data_dir, "documents"))
