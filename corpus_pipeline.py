"""Prepares a corpus of documents for training: five stages, each over all that the one before kept.

``STAGES`` lists them in order. A stage takes the session, the documents and the data folder, and
returns a DataFrame; all but the last return the columns of ``documents``. :func:`run` writes each
stage's result to the checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.llm import bpe, decontamination, near_duplicates, quality_rules, repeated_passages
from varlake.llm.jobs import tokenizer_path
from varlake.sources.scratch import materialize
from varlake.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules or come from a rejected host."""
    judged = quality_rules.judge_documents(docs, into="_quality")
    return judged.where("_quality.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that repeat in the corpus from every text and updates its length."""
    cut = repeated_passages.remove_repeated_passages(docs, n_words="_words", n_removed="_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain benchmark passages."""
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document and the text they decode to."""
    return bpe.encode_and_decode(docs.select("doc_id", "text"), tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages, from ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
