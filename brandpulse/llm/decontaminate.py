"""Finding benchmark passages in documents by winnowing.

Ten consecutive words of an item are a window. Each window is known by its smallest
hash of five consecutive words, so equal windows have equal fingerprints wherever they
stand, and no shared passage of ten words or more is missed. Windows of documents whose
fingerprint the benchmark may have are few; these are compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.batches import limit_batches
from brandpulse.llm.filters import bitmaps, to_bytes
from brandpulse.llm.words import LETTERS_AND_DIGITS, hash_ngrams, hash_words, mix
from brandpulse.session import checkpoint_root

WINDOW, GRAM = 10, 5
#: Size of the filter of benchmark fingerprints that every task gets: 1 MB.
FILTER_BITS = 1 << 23


def split_words(text: bytes | None) -> list[bytes]:
    """Words of ASCII letters and digits and any other characters beyond ASCII; A-Z count as a-z."""
    return (text or b"").translate(LETTERS_AND_DIGITS).split()


def fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """A slot of the filter for each run of ``length`` words: that of its smallest
    n-gram hash, or for runs shorter than a window that of the run's own hash."""
    if length < WINDOW:
        found = mix(hash_ngrams(hashes, length) + np.uint64(length))
    else:
        grams = hash_ngrams(hashes, GRAM)
        found = grams[:max(0, len(hashes) - WINDOW + 1)].copy()
        for i in range(1, WINDOW - GRAM + 1):
            np.minimum(found, grams[i:i + len(found)], out=found)
        found = mix(found)
    return (found % np.uint64(FILTER_BITS)).astype(np.int64)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, lengths, windows, slots = [], [], [], []
        for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist(), strict=True):
            words = split_words(text)
            length = min(WINDOW, len(words))
            if length:
                own = [b" ".join(words[i:i + length]) for i in range(len(words) - length + 1)]
                items += [item] * len(own)
                lengths += [length] * len(own)
                windows += own
                slots += fingerprints(hash_words(words), length).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.string()), pa.array(lengths, pa.int32()), pa.array(windows, pa.binary()),
             pa.array(slots, pa.int64())], ["item", "length", "window", "slot"])


def _candidates(batches: Iterator[pa.RecordBatch], lengths: list[int], known) -> Iterator[pa.RecordBatch]:
    bits = np.frombuffer(known.value, np.uint8)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("window", pa.binary())]))
    for batch in batches:
        counts, found = [], []
        for text in batch["text"].to_pylist():
            words = split_words(text)
            counts.append(len(words))
            hashes, own = hash_words(words), []
            for length in lengths:
                slots = fingerprints(hashes, length)
                hits = np.flatnonzero(bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)
                own += [{"start": i, "window": b" ".join(words[i:i + length])} for i in hits.tolist()]
            found.append(own)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.int64()), pa.array(found, kind)],
                                         ["id", "n_words", "found"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of each document stand in a benchmark passage, and of which items.

    A window is ten consecutive words of an item, or the whole item if it is shorter.
    One row per input row: the id, ``n_words``, ``n_hit`` (words inside an occurrence of
    any window), ``items`` (ids of the items whose windows occur, as sorted strings) and ``spans``
    (first word and end of each passage found). Null texts have no words; items without an
    id mark words but are not listed.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    limit_batches(spark)
    windows = benchmark.select(
        F.col(item_col).cast("string").alias("item"),
        F.encode(F.coalesce(item_text_col, F.lit("")), "UTF-8").alias("text"),
    ).mapInArrow(_item_windows, "item string, length int, window binary, slot long").checkpoint()
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    known = spark.sparkContext.broadcast(to_bytes(bitmaps(windows), FILTER_BITS))
    scanned = docs.select(
        F.col(id_col).alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    schema = f"id {scanned.schema['id'].dataType.simpleString()}, n_words long, found array<struct<start:int,window:binary>>"
    scanned = (scanned.mapInArrow(lambda batches: _candidates(batches, lengths, known), schema)
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    items = windows.groupBy("window").agg(F.first("length").alias("length"), F.collect_set("item").alias("items"))
    # Words covered by any of a document's runs, which are as many as it has words at most.
    runs = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    merged = F.aggregate(
        runs, F.array().cast("array<struct<start:int,end:int>>"),
        lambda spans, run: F.when(
            (F.size(spans) > 0) & (F.element_at(spans, F.greatest(F.size(spans), F.lit(1)))["end"] >= run["start"]),
            F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(F.struct(
                F.element_at(spans, -1)["start"].alias("start"),
                F.greatest(F.element_at(spans, -1)["end"], run["end"]).alias("end")))),
        ).otherwise(F.concat(spans, F.array(run))))
    hits = (scanned.select("row", F.explode("found").alias("hit")).select("row", "hit.*").join(items, "window")
            .groupBy("row").agg(merged.alias("spans"), F.array_sort(
                F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return scanned.drop("found").join(hits, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns as they were."""
    found = find_contamination(docs, benchmark, id_col, text_col).where("n_hit > 0").select(F.col(id_col).alias("__hit"))
    return docs.join(found, docs[id_col] == found["__hit"], "left_anti")
