"""Turns raw documents into packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept, and the folder of
tables.  ``run`` stores every stage's result as Parquet in the shared folder, so
a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import without_benchmark
from quarry.llm.frames import staged
from quarry.llm.language import fit_languages, held_out, in_known_language
from quarry.llm.near_duplicates import one_of_each
from quarry.llm.packing import pack_documents
from quarry.llm.secrets import redact_secrets
from quarry.session import read_table


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in none of the labelled languages, and those without a letter."""
    return in_known_language(docs, fit_languages(docs.filter(~F.coalesce(held_out(), F.lit(False)))))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces secrets inside the texts; every document stays.  A column ``n_chars``, if there is one, follows the new text."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places all documents in training sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("languages", known_languages),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of all documents in the folder of tables."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
