"""Applying a page's post fetches one after another, as Spark joins and windows.

Each fetch, in order of (fetched_at, fetch_id), is judged against the state the
previous fetch left: items before the cursor whose key is not yet known are new,
and the cursor moves to the fetch's first key when the fetch reached the old
cursor. The only truly sequential part is the cursor, and it is resolved here
without a per-page loop:

* From a fetch j whose cursor moved to its first key f_j, the next move happens at
  the first later fetch that contains f_j and has a non-empty first key. That
  successor is a ``lead`` over the occurrences of each key.
* The fetches where the cursor moves are the chain of successors from the first
  move. The chain is marked by pointer jumping: log2(chain length) self-joins of
  the fetch-level table, each cut from its lineage by a checkpoint.
* With the cursor known before every fetch, a key is new in the first fetch
  where it appears before the cut, unless it was already known or was the
  first key of an earlier fetch: a per-key minimum over candidate occurrences.

All steps are fetch- or item-level joins and windows partitioned by page and
key. Items are never gathered per page: the only per-page windows run over the
fetch list (one row per fetch) as streaming sorted windows, and nothing goes
through the driver but the length of the longest move chain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.operators.state import PAGE, fetch_list


@dataclass
class FetchOutcome:
    fetches: DataFrame    # per fetch: seq, fetched_at, first_key, cursor_before, boundary_found, moved
    new_items: DataFrame  # platform, page, fetch_id, feed_pos, post_key
    state: DataFrame      # per page: last_seen_post_id, new_posts, last_scraped_at, fetches
    known: DataFrame      # platform, page, post_key after all fetches


def _keep(df: DataFrame) -> DataFrame:
    """Persist a reused intermediate. It stays a small leaf in later plans and
    is recomputed from its lineage if an executor holding it is lost."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared checkpoint folder. Jump tables join themselves,
    so without a lineage cut each level would double the plan."""
    return df.checkpoint(eager=True)


def jump_levels(max_chain: int) -> int:
    """Jump tables needed to reach every node of chains of ``max_chain`` nodes."""
    return max(1, math.ceil(math.log2(max_chain + 1)))


def chain_from(starts: DataFrame, succ: DataFrame, max_chain: int) -> DataFrame:
    """Nodes reachable from each page's start along ``succ`` pointers.

    ``starts``: (platform, page, seq). ``succ``: (platform, page, seq, nxt) with
    nxt null at the end of a chain. Pointer jumping builds jump tables for 1, 2,
    4, ... steps, then extends the start set by each jump from the longest down,
    which reaches every distance below 2^levels; ``max_chain`` bounds the
    longest chain (the most movers of one page).
    """
    levels = [_cut(succ.where(F.col("nxt").isNotNull()))]
    for _ in range(jump_levels(max_chain) - 1):
        a, b = levels[-1].alias("a"), levels[-1].alias("b")
        nxt = (a.join(b, [F.col("a.platform") == F.col("b.platform"), F.col("a.page") == F.col("b.page"),
                          F.col("a.nxt") == F.col("b.seq")])
               .select(F.col("a.platform").alias("platform"), F.col("a.page").alias("page"),
                       F.col("a.seq").alias("seq"), F.col("b.nxt").alias("nxt")))
        levels.append(_cut(nxt))
    reached = starts.select(*PAGE, "seq")
    for j in reversed(levels):
        step = reached.join(j, [*PAGE, "seq"]).select(*PAGE, F.col("nxt").alias("seq"))
        reached = _cut(reached.unionByName(step).distinct())
    return reached


def apply_fetches(rows: DataFrame, state: DataFrame, known: DataFrame) -> FetchOutcome:
    """Apply every fetch in ``rows`` in order to ``state`` and ``known``.

    ``rows``: one row per landed post item: platform, page, fetch_id, feed_pos,
    fetched_at and post_key (null when the item does not parse).
    ``state``: platform, page, last_seen_post_id (the cursor before the first fetch).
    ``known``: platform, page, post_key.
    """
    rows, state, known = _keep(rows), _keep(state), _keep(known)
    fetches = fetch_list(rows)
    by_page = Window.partitionBy(*PAGE).orderBy("fetched_at", "fetch_id")
    fetches = fetches.withColumn("seq", F.row_number().over(by_page).cast("bigint"))
    fetches = _keep(fetches)

    items = (rows.where(F.col("post_key").isNotNull() & (F.col("post_key") != ""))
             .join(fetches.select(*PAGE, "fetch_id", "seq", "first_key"), [*PAGE, "fetch_id"]))
    cursor0 = state.select(*PAGE, F.coalesce("last_seen_post_id", F.lit("")).alias("c0"))

    # Occurrences of keys in fetches that can move the cursor (non-empty first key).
    occ = items.where(F.col("first_key") != "").select(*PAGE, "post_key", "seq").distinct()
    by_key = Window.partitionBy(*PAGE, "post_key").orderBy("seq")
    occ_next = occ.withColumn("nxt", F.lead("seq").over(by_key))
    movers = fetches.where(F.col("first_key") != "")
    succ = (movers.join(occ_next.withColumnRenamed("post_key", "first_key"), [*PAGE, "first_key", "seq"], "left")
            .select(*PAGE, "seq", "nxt"))

    # First move: the first mover containing the initial cursor, or the first
    # mover at all when the cursor is empty.
    first_any = movers.groupBy(*PAGE).agg(F.min("seq").alias("s_any"))
    first_hit = (occ.join(cursor0, PAGE).where(F.col("post_key") == F.col("c0"))
                 .groupBy(*PAGE).agg(F.min("seq").alias("s_hit")))
    starts = (cursor0.join(first_any, PAGE, "left").join(first_hit, PAGE, "left")
              .select(*PAGE, F.when(F.col("c0") == "", F.col("s_any")).otherwise(F.col("s_hit")).alias("seq"))
              .where(F.col("seq").isNotNull()))
    most_movers = movers.groupBy(*PAGE).count().agg(F.max("count")).first()[0] or 0
    moved = chain_from(starts, succ, most_movers).withColumn("moved", F.lit(True))

    # Cursor before each fetch: the first key of the last earlier move, else c0.
    f = (fetches.join(moved, [*PAGE, "seq"], "left").join(cursor0, PAGE, "left")
         .withColumn("moved", F.coalesce("moved", F.lit(False))))
    before = Window.partitionBy(*PAGE).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    f = f.withColumn("cursor_before", F.coalesce(
        F.last(F.when(F.col("moved"), F.col("first_key")), ignorenulls=True).over(before),
        F.col("c0"), F.lit("")))

    # Boundary and cut of each fetch against its cursor.
    at_cursor = (F.col("cursor_before") != "") & (F.col("post_key") == F.col("cursor_before"))
    per_fetch = (items.join(f.select(*PAGE, "fetch_id", "cursor_before"), [*PAGE, "fetch_id"])
                 .groupBy(*PAGE, "fetch_id").agg(
                     F.bool_or(at_cursor).alias("hit"),
                     F.min(F.when(at_cursor, F.col("feed_pos"))).alias("cut")))
    f = (f.join(per_fetch, [*PAGE, "fetch_id"], "left")
         .withColumn("boundary_found", (F.col("cursor_before") == "") | F.coalesce("hit", F.lit(False))))
    fetches_out = f.select(*PAGE, "fetch_id", "seq", "fetched_at", "first_key", "cursor_before",
                           "boundary_found", "moved", "cut")
    fetches_out = _keep(fetches_out)

    # New items: first candidate occurrence of a key not known before.
    cand = (items.join(fetches_out.select(*PAGE, "fetch_id", "cut"), [*PAGE, "fetch_id"])
            .where(F.col("cut").isNull() | (F.col("feed_pos") < F.col("cut")))
            .join(known.select(*PAGE, "post_key"), [*PAGE, "post_key"], "left_anti"))
    cand = cand.withColumn("min_cand", F.min("seq").over(Window.partitionBy(*PAGE, "post_key")))
    first_as_top = (fetches_out.where(F.col("first_key") != "")
                    .groupBy(*PAGE, F.col("first_key").alias("post_key")).agg(F.min("seq").alias("min_top")))
    new_items = (cand.where(F.col("seq") == F.col("min_cand"))
                 .join(first_as_top, [*PAGE, "post_key"], "left")
                 .where(F.col("min_top").isNull() | (F.col("min_top") >= F.col("seq")))
                 .select(*PAGE, "fetch_id", "feed_pos", "post_key"))
    new_items = _keep(new_items)

    # Final state per page.
    last_move = (fetches_out.where("moved").groupBy(*PAGE)
                 .agg(F.max_by("first_key", "seq").alias("moved_to")))
    last_fetch = fetches_out.groupBy(*PAGE).agg(
        F.max_by("fetched_at", "seq").alias("last_fetched_at"), F.count(F.lit(1)).alias("fetches"))
    n_new = new_items.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("new_posts"))
    page_out = (cursor0.join(last_move, PAGE, "left").join(last_fetch, PAGE, "left").join(n_new, PAGE, "left")
                .select(*PAGE, F.coalesce("moved_to", "c0").alias("last_seen_post_id"),
                        F.coalesce("new_posts", F.lit(0)).cast("bigint").alias("new_posts"),
                        "last_fetched_at", F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches")))
    known_out = (known.select(*PAGE, "post_key")
                 .unionByName(new_items.select(*PAGE, "post_key"))
                 .unionByName(fetches_out.where(F.col("first_key") != "")
                              .select(*PAGE, F.col("first_key").alias("post_key")))
                 .distinct())
    return FetchOutcome(fetches=fetches_out, new_items=new_items, state=page_out, known=known_out)
