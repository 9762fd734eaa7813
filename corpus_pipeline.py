"""Prepares documents for training a language model: five stages from raw text to token windows.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before it kept. Its
result is written as Parquet and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquifer.llm.encoders import tokenizer_path
from aquifer.llm.language import accepted_documents
from aquifer.llm.near_duplicates import distinct_documents
from aquifer.llm.packing import VOCABULARY, packed_pieces
from aquifer.llm.private_data import with_surrogates
from aquifer.llm.quality import sound_documents
from aquifer.llm.tables import read_table, written


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear."""
    return accepted_documents(docs)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rated ones of the folder's ``labels`` table suggest are sound."""
    return sound_documents(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return distinct_documents(docs)


def private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data and secrets replaced by surrogates."""
    return with_surrogates(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in windows of 2048."""
    return packed_pieces(docs, tokenizer_path(VOCABULARY))


STAGES = [
    ("language", language),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("private_data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
