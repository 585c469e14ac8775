"""Cleaning a document table for training, from raw rows to packed windows.

Each stage takes what the stage before it kept, stored as Parquet in between;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirestar.llm.decontaminate import keep_clean
from hirestar.llm.language import keep_identified
from hirestar.llm.near_duplicates import one_of_each
from hirestar.llm.packing import pack_texts
from hirestar.llm.quality import keep_good
from hirestar.llm.tables import saved
from hirestar.llm.tokens import tokenizer_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told."""
    return keep_identified(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return keep_clean(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, packed into windows."""
    return pack_texts(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("language", known_languages),
    ("near-duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("packing", training_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
