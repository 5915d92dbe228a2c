"""Preparation of text corpora for training language models: filtering, deduplication,
decontamination, extraction, tokenisation and scoring, each as a Spark job over whole tables.

Operators take DataFrames and column names; :mod:`varlake.llm.jobs` applies them to the tables of a
data folder. Nothing outside this package imports it.
"""
