"""Exact duplicates by a counting Bloom filter.

The first pass hashes each text into a slot of a fixed-size filter and marks the
slots that more than one text hit. Only a text in a marked slot can have a copy,
so the second pass shuffles those rows alone; all others go straight through. The
filter decides how many rows shuffle, never which copies are found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.filters import bitmaps, filter_bits, flag_possible, slot_of


def flag_possible_copies(docs: DataFrame, text_col: str = "text", bits: int | None = None) -> DataFrame:
    """``row`` (the whole input row), ``text`` (null as empty) and ``possible``, which
    is true for every row whose text occurs more than once."""
    rows = docs.select(F.struct("*").alias("row")).withColumn("text", F.coalesce(F.col("row")[text_col], F.lit("")))
    bits = bits or filter_bits(docs.count())
    repeated = rows.select(slot_of(F.col("text"), bits).alias("slot")).groupBy("slot").count().where("count > 1")
    return flag_possible(rows, F.col("text"), bitmaps(repeated), bits)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 bits: int | None = None) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id.

    One row per document with its id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as empty. Rows that repeat both id and text
    are one document. Documents without an id stay only where no copy has one.
    """
    flagged = flag_possible_copies(docs.select(F.col(id_col), F.col(text_col)), text_col, bits).select(
        F.col("row")[id_col].alias("id"), F.sha2("text", 256).alias("sha"), "possible")
    alone = flagged.where("not possible").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    rows = flagged.where("possible").select("id", "sha").distinct()
    # Joined on another form of the digest: the rows then get an exchange of their own,
    # which adaptive execution can split where one text holds a large share of them.
    groups = rows.groupBy("sha").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select(
        F.unhex("sha").alias("key"), "keep_id", "group_size")
    copies = rows.withColumn("key", F.unhex("sha")).join(groups, "key").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "sha")
    return alone.unionByName(copies).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      bits: int | None = None) -> DataFrame:
    """``docs`` with one row for each text, that with the largest id, all columns as they were."""
    flagged = flag_possible_copies(docs, text_col, bits)
    best = (flagged.where("possible").groupBy(F.sha2("text", 256).alias("sha"))
            .agg(F.max_by("row", F.coalesce(F.col("row")[id_col], F.lit(-(1 << 63)))).alias("row")))
    return flagged.where("not possible").select("row").unionByName(best.select("row")).select("row.*")
