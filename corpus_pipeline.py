"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept. All but the last return documents
with their columns unchanged; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandpulse.llm.decontaminate import drop_contaminated
from brandpulse.llm.exact_dedup import drop_exact_copies
from brandpulse.llm.jaccard import keep_one_per_group
from brandpulse.llm.langid import keep_identified, learn_languages
from brandpulse.llm.packing import pack_documents
from brandpulse.llm.queries import read_tokenizer
from brandpulse.session import new_run_dir
from brandpulse.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language that the labelled documents teach."""
    return keep_identified(docs, learn_languages(docs), taught_only=True)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_per_group(docs, n=5, threshold=0.8)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1,024."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Each result is written to the session's
    shared folder and read again, so a lost executor never costs more than the stage it was in."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
