"""The corpus operators applied to the tables of a folder, with their usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.backoff import score_documents
from brandpulse.llm.decontaminate import find_contamination
from brandpulse.llm.exact_dedup import exact_copies
from brandpulse.llm.importance import resample
from brandpulse.llm.jaccard import similar_documents
from brandpulse.llm.langid import identify_languages, learn_languages
from brandpulse.llm.licenses import find_licenses
from brandpulse.llm.packing import pack_documents
from brandpulse.llm.toxicity import learn_toxicity, score_toxicity
from brandpulse.sources.tables import read_table


def bucket_of(id_col: str, buckets: int) -> Column:
    """A fixed split of documents by id, used to hold some out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % buckets


def read_tokenizer(folder: str | None = None) -> str:
    """The definition of the tokeniser in ``folder``, which defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def documents_with_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts and notices in the documents, with where they stand."""
    return find_licenses(read_table(spark, base_dir, "documents"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_copies(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = bucket_of("doc_id", 4) == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out_column("row.doc_id", 4, 2), "lang_pred", "score")


def held_out_column(id_col: str, buckets: int, bucket: int) -> Column:
    return (bucket_of(id_col, buckets) == bucket).alias("held_out")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, base_dir, "documents"), n=3, threshold=0.9)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labelled documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.where(bucket_of("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "row.doc_id", held_out_column("row.doc_id", 5, 0), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in the documents: words hit and items found."""
    found = find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn by their resemblance to those labelled as good, as many as the
    labels' share of good documents suggests."""
    labels = read_table(spark, base_dir, "labels").where("quality is not null")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample(read_table(spark, base_dir, "documents"), labels.where("quality = 1"), share)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where all documents' tokens stand in sequences of 1,024, with a checksum of each piece."""
    return pack_documents(read_table(spark, base_dir, "documents"), read_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's score under a language model of all documents."""
    return score_documents(read_table(spark, base_dir, "documents"))
