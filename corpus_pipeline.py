"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; ``run`` writes
each result to shared storage and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm import decontamination, jaccard_join, language_id, line_quality, packing
from bankflow.llm.store import written
from bankflow.llm.tokens import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language known to the corpus."""
    return language_id.accepted_documents(docs, host="source", declared="lang")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk and remove the lines that a source repeats on its pages."""
    return line_quality.clean(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.first_copies(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 2048."""
    return packing.pack(docs, tokenizer_file(), end_id=50256)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each),
    ("benchmarks", no_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
