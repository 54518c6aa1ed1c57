"""Choosing documents that resemble a target by importance resampling.

Words and pairs of words are hashed into a fixed number of buckets. Bucket frequencies
in the target texts and in all texts are two simple generative models; a document's weight
is the ratio of its probabilities under them. Adding Gumbel noise to the logarithm of the
weights and taking the largest sums draws documents without replacement by weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.words import ASCII_LOWER, hash_ngrams, hash_words
from brandpulse.session import checkpoint_root

BUCKETS = 10_000


def buckets(text: bytes | None) -> np.ndarray:
    """The bucket of each word and of each pair of neighbouring words."""
    hashes = hash_words((text or b"").translate(ASCII_LOWER).split())
    return (np.concatenate([hashes, hash_ngrams(hashes, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, target in zip(batch["text"].to_pylist(), batch["target"].to_pylist(), strict=True):
            found = np.bincount(buckets(text), minlength=BUCKETS)
            total[0] += found
            if target:
                total[1] += found
    yield pa.RecordBatch.from_arrays([np.arange(BUCKETS), total[0], total[1]], ["bucket", "n", "n_target"])


def _weighted(batches: Iterator[pa.RecordBatch], ratio: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = [float(ratio[buckets(text)].sum()) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(weights, pa.float64())], ["id", "log_weight"])


def importance_weights(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       max_targets: int = 50_000) -> DataFrame:
    """``id`` and ``log_weight`` of every row of ``docs``: how much likelier the text is under the target's model.

    ``target_ids`` names the documents that stand for the target, in a column like ``id_col``. At most
    about ``max_targets`` of them, chosen by hash, make the target's model; the other model counts all texts.
    Null and empty texts weigh 0.
    """
    ids = target_ids.select(F.col(id_col).alias("target_id")).where("target_id is not null").distinct()
    share = max_targets / max(max_targets, ids.count())
    chosen = ids.where(F.pmod(F.xxhash64("target_id"), F.lit(1 << 30)) < int(share * (1 << 30))).withColumn("target", F.lit(True))
    texts = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    marked = texts.join(F.broadcast(chosen), texts.id == chosen.target_id, "left").select(
        "text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = marked.mapInArrow(_counted, "bucket long, n long, n_target long").groupBy("bucket").agg(F.sum("n"), F.sum("n_target"))
    table = np.ones((2, BUCKETS))
    for bucket, n, n_target in counts.collect():
        table[:, bucket] += n, n_target
    ratio = np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum())
    return texts.mapInArrow(lambda batches: _weighted(batches, ratio), texts.select("id").schema.add("log_weight", "double"))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest double, found digit by digit from counts of at most 65,536 groups
    each, so that no task and no machine ever sorts all rows. Infinite if ``k`` is below 1."""
    if k < 1:
        return math.inf
    low, high = (values.agg(F.min(column), F.max(column)).first())
    while low < high:
        step = (high - low) / 65_536
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(65_535)) if step else F.lit(0)
        groups = (values.where(F.col(column).between(low, high)).groupBy(place.alias("place"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for group in sorted(groups, key=lambda g: -g.place):
            if k <= group.n:
                low, high = group.low, group.high
                break
            k -= group.n
    return low


def resample(docs: DataFrame, target_ids: DataFrame, fraction: float, id_col: str = "doc_id", text_col: str = "text",
             seed: int = 0, max_targets: int = 50_000) -> DataFrame:
    """Draw ``fraction`` of the documents without replacement, by their resemblance to the target.

    One row per input row: id, ``log_weight``, ``key`` (with Gumbel noise, drawn from the id and the
    seed) and ``selected``. Rows tied with the last one drawn, such as repeated rows, are drawn too.
    """
    checkpoint_root(docs.sparkSession)
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = (importance_weights(docs, target_ids, id_col, text_col, max_targets)
             .withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint())
    least = kth_largest(keyed, "key", round(fraction * keyed.count()))
    return keyed.select(F.col("id").alias(id_col), "log_weight", "key", (F.col("key") >= least).alias("selected"))
