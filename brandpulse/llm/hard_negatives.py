"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

A positive's negatives must score between two shares of the positive's own score. These windows
overlap, so they are not searched one by one. The positives' upper limits cut the scores into
disjoint slots; each row falls into one slot, tasks keep the best few of each slot, and merging the
slots from the lowest upwards gives the best few below every limit. A window's lower limit then only
drops rows from that list.

Every anchor is compared with every row. Both are dealt into blocks of bounded size, and a task
multiplies one pair of blocks at a time, so memory does not depend on the size of the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.llm.storage import stored

#: Rows and anchors in a block, blocks of rows that share one copy of an anchor block, and scores held at once.
BLOCK_ROWS, BLOCKS_PER_COPY, SCORES_AT_ONCE = 4096, 4, 1 << 20
#: Components are held at the size that keeps 100 times any score within 64 bits.
LARGEST_SCORE = 1 << 56

BEST = "anchor_id long, slot int, id long, score long"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` (components times ``scale``, rounded down) of the rows that
    have all of them and only finite components. Rows that repeat an id are one: the greatest."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where("id is not null and label is not null and vector is not null").where(~bad)
    bound = F.floor(F.sqrt(F.lit(float(LARGEST_SCORE)) / F.greatest(F.size("vector"), F.lit(1)))).cast("double")
    whole = F.transform("vector", lambda x: F.greatest(-bound, F.least(bound, F.floor(F.least(
        F.lit(1e15), F.greatest(F.lit(-1e15), x * scale))).cast("double"))))
    return rows.groupBy("id").agg(F.max(F.struct("label", whole.alias("vector"))).alias("row")).select("id", "row.*")


def blocks(rows: DataFrame, name: str, count: int, width: int) -> DataFrame:
    """``rows`` dealt by id into ``count`` blocks, one row each: ids, labels and vectors end to end.
    Vectors shorter than ``width`` are filled up with zeros."""
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width) if width else F.col("vector")
    columns = [c for c in rows.columns if c != "vector"]
    return (rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name))
            .agg(F.collect_list(F.struct(*columns, filled.alias("vector"))).alias("rows"))
            .select(name, F.struct(*[F.col(f"rows.{c}").alias(c) for c in columns],
                                   F.flatten("rows.vector").alias("vector")).alias(f"{name}_rows")))


def leaders(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each anchor and slot: higher scores first, then smaller ids."""
    order = np.lexsort((found["id"], -found["score"], found["slot"], found["anchor_id"]))
    found = found.iloc[order]
    return found[found.groupby(["anchor_id", "slot"], sort=False).cumcount().to_numpy() < k]


def _block(rows: pa.StructScalar) -> dict:
    """A block's columns as numpy arrays, with ``vector`` as a matrix; ``scores`` keeps its lists."""
    columns = {name: rows[name].values for name in rows if name != "scores"}
    ids = columns["id"].to_numpy(zero_copy_only=False)
    matrix = columns["vector"].to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    return {"id": ids, "label": columns["label"].to_pylist(), "vector": matrix} | (
        {"scores": rows["scores"].as_py()} if "scores" in rows else {})


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products, in floating point where that cannot round."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if largest < 1 << 53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _compare(anchors: dict, rows: dict, low: int, high: int) -> Iterator[pd.DataFrame]:
    """Candidates of one pair of blocks. Anchors without positives look for them: other rows of their
    label, all in slot 0. The others look for rows of other labels within their positives' limits; the
    slot is the number of the last positive whose upper limit the score does not exceed."""
    numbers = {name: i for i, name in enumerate(dict.fromkeys([*anchors["label"], *rows["label"]]))}
    own, other = (np.array([numbers[name] for name in block["label"]]) for block in (anchors, rows))
    step = max(1, SCORES_AT_ONCE // len(other))
    for at in range(0, len(own), step):
        part = slice(at, at + step)
        scores = _products(anchors["vector"][part], rows["vector"])
        same = own[part, None] == other
        if "scores" in anchors:
            lists = anchors["scores"][part]
            upper = np.full((len(lists), max(map(len, lists))), np.iinfo(np.int64).min)
            for line, positives in zip(upper, lists):
                line[:len(positives)] = [score * high // 100 for score in positives]
            lower = np.array([-(-positives[-1] * low // 100) for positives in lists])
            a, r = np.nonzero(~same & (scores <= upper[:, :1]) & (scores >= lower[:, None]))
            slot = (scores[a, r][:, None] <= upper[a]).sum(axis=1) - 1
        else:
            a, r = np.nonzero(same & (anchors["id"][part, None] != rows["id"]))
            slot = np.zeros(len(a), np.int64)
        yield pd.DataFrame({"anchor_id": anchors["id"][part][a], "slot": slot.astype(np.int32),
                            "id": rows["id"][r], "score": scores[a, r]})


def best_of_pairs(pairs: DataFrame, k: int, low: int, high: int) -> DataFrame:
    """The ``k`` best candidates of each anchor and slot over all pairs of blocks.

    A task keeps only the best so far of the anchor block at hand; Spark then ranks what the tasks kept."""
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, current = None, None
        for batch in batches:
            for number, left, right in zip(*(batch[name] for name in ("anchors", "anchors_rows", "block_rows"))):
                if best is not None and number != current:
                    yield pa.RecordBatch.from_pandas(best, preserve_index=False)
                    best = None
                current = number
                found = [leaders(part, k) for part in _compare(_block(left), _block(right), low, high)]
                best = leaders(pd.concat(found if best is None else [best, *found]), k)
        if best is not None:
            yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return pairs.mapInArrow(combine, BEST).withColumn("place", rank).where(F.col("place") <= k)


def pair_blocks(anchors: DataFrame, anchor_blocks: int, rows: DataFrame, row_blocks: int, width: int) -> DataFrame:
    """Every block of anchors beside every block of rows. The join's key holds a number of row blocks
    as well, so that few blocks of anchors still make many tasks.

    Blocks are always shuffled: stored vectors can be many times larger in memory than their files,
    whose size Spark goes by when it chooses tables to collect and send to every task."""
    copies = -(-row_blocks // BLOCKS_PER_COPY)
    left = blocks(anchors, "anchors", anchor_blocks, width).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    right = rows.withColumn("copy", F.pmod("block", F.lit(copies))).withColumn(
        "anchors", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
    return right.join(left.hint("merge"), ["anchors", "copy"])


def merge_slots(positives: Column, found: Column, k: int, low: int) -> Column:
    """For each positive of an anchor, the ``k`` best of ``found`` below its upper limit that reach its
    lower one. Slots are merged from the last, which has the lowest scores, upwards: a slot's rows
    all come before those of the slots after it."""
    none = F.slice(found, 1, 0)
    start = F.struct(none.alias("best"), F.slice(F.array(none), 1, 0).alias("lists"))

    def add_slot(state: Column, slot: Column) -> Column:
        best = F.slice(F.concat(F.filter(found, lambda row: row.slot == slot), state.best), 1, k)
        return F.struct(best.alias("best"), F.concat(F.array(best), state.lists).alias("lists"))

    slots = F.reverse(F.sequence(F.lit(0), F.size(positives) - 1))
    lists = F.aggregate(slots, start, add_slot).lists
    return F.zip_with(positives, lists, lambda positive, best: F.struct(
        positive.id.alias("positive_id"), positive.score.alias("positive_score"),
        F.filter(best, lambda row: row.score * 100 >= positive.score * low).alias("negatives")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The hardest negatives of the nearest positives of each anchor.

    Anchors are the rows where ``is_anchor`` (on column ``id``) holds. A score is the inner product of
    vectors whose components are times ``scale`` and rounded down. An anchor's positives are its best
    ``positives`` other rows of the same label; a positive's negatives are the best ``negatives`` rows of other
    labels that score ``low`` to ``high`` percent of it. Equal scores go by the smaller id.

    Rows without id, label or vector, or with a null or non-finite component, take no part; rows that
    repeat an id count once; shorter vectors have zeros at their end. An anchor without positives or
    negatives gives no rows, and so does an empty table.
    """
    rows = stored(usable_vectors(vectors, id_col, vector_col, label_col, scale), "vectors")
    anchors = rows.where(is_anchor)
    n_rows, width = rows.agg(F.count("id"), F.max(F.size("vector"))).first()
    row_blocks, anchor_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in (n_rows, anchors.count()))
    dealt = stored(blocks(rows, "block", row_blocks, width or 0), "vector_blocks")

    near = best_of_pairs(pair_blocks(anchors, anchor_blocks, dealt, row_blocks, width or 0), positives, low, high)
    near = stored(near.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "score", "id"))).alias("positives")), "positives")
    anchors = anchors.join(near.select(F.col("anchor_id").alias("id"), F.col("positives.score").alias("scores")).hint("merge"), "id")
    found = best_of_pairs(pair_blocks(anchors, anchor_blocks, dealt, row_blocks, width or 0), negatives, low, high)
    found = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "place", "score", "id"))).alias("found"))
    ordered = F.transform("found", lambda row: F.struct(row.slot.alias("slot"), row.score.alias("score"), row.id.alias("id")))
    merged = near.join(found.hint("merge"), "anchor_id").select(
        "anchor_id", F.explode(merge_slots(F.col("positives"), ordered, negatives, low)).alias("of"))
    return (merged.select("anchor_id", "of.positive_id", "of.positive_score", F.posexplode("of.negatives").alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"),
                    F.col("negative.id").alias("negative_id"), "positive_score", F.col("negative.score").alias("negative_score")))
