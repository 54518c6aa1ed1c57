"""Loader state: the per-page cursor, the known-key set and the counters.

State is keyed by (platform, page) and lives in two tables, ``page_state`` (one
row per page) and ``seen_keys`` (one row per known post key). The known-key set
grows without bound, so it is always a table joined by key, never a driver-side
collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions.scalars import first_nonempty

PAGE = ["platform", "page"]


def registry_pages(brand_pages: DataFrame) -> DataFrame:
    return brand_pages.select(*PAGE).distinct()


def normalize_state(brand_pages: DataFrame, page_state: DataFrame) -> DataFrame:
    """Every registry page present, counters and cursor filled, completion cleared."""
    reg = registry_pages(brand_pages).withColumn("in_registry", F.lit(True))
    st = page_state.dropDuplicates(PAGE)
    return (reg.join(st, PAGE, "full_outer").select(
        *PAGE,
        F.lit(False).alias("completed"),
        F.coalesce("posts_scraped", F.lit(0)).cast("bigint").alias("posts_scraped"),
        F.coalesce("comments_scraped", F.lit(0)).cast("bigint").alias("comments_scraped"),
        F.coalesce("last_seen_post_id", F.lit("")).alias("last_seen_post_id"),
        F.col("last_scraped_at"),
        F.coalesce("in_registry", F.lit(False)).alias("in_registry")))


def fb_stored_key() -> Column:
    """A stored Facebook post's key: post_id, else post_url; null without either."""
    return first_nonempty("post_id", "post_url")


def ig_stored_key() -> Column:
    """A stored Instagram post's key: post_id, short_code or post_url, the first that it has."""
    return first_nonempty("post_id", "short_code", "post_url")


def stored_keys(fb_posts: DataFrame, ig_posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each stored post row's key with its place and the columns ``keep``; rows without a key are dropped."""
    fb = fb_posts.select(F.lit("Facebook").alias("platform"), "page", fb_stored_key().alias("post_key"),
                         "batch_id", "feed_pos", *keep)
    ig = ig_posts.select(F.lit("Instagram").alias("platform"), "page", ig_stored_key().alias("post_key"),
                         "batch_id", "feed_pos", *keep)
    return fb.unionByName(ig).where(F.col("post_key").isNotNull())


def existing_keys(fb_posts: DataFrame, ig_posts: DataFrame) -> DataFrame:
    """One row per stored (platform, page, post_key) with its first stored
    position (smallest batch_id, then feed_pos) and its number of rows."""
    keys = stored_keys(fb_posts, ig_posts)
    return keys.groupBy(*PAGE, "post_key").agg(
        F.min(F.struct("batch_id", "feed_pos")).alias("_first"),
        F.count(F.lit(1)).alias("stored_rows")).select(
        *PAGE, "post_key", F.col("_first.batch_id").alias("first_batch_id"),
        F.col("_first.feed_pos").alias("first_feed_pos"), "stored_rows")


def seed_state(normalized: DataFrame, seen_keys: DataFrame, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seed state from what is stored. Returns (state, known keys).

    Known keys are the page's seen keys together with its stored keys. An empty
    cursor takes the page's first stored key, and posts_scraped is raised to
    the number of known keys, for pages with stored rows.
    """
    pages = normalized.select(*PAGE)
    known = (seen_keys.select(*PAGE, "post_key")
             .unionByName(existing.select(*PAGE, "post_key"))
             .distinct()
             .join(pages, PAGE, "left_semi"))
    n_known = known.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("known_keys"))
    first = existing.groupBy(*PAGE).agg(
        F.min(F.struct("first_batch_id", "first_feed_pos", "post_key")).alias("_f"))
    first = first.select(*PAGE, F.col("_f.post_key").alias("first_key"))
    st = normalized.join(n_known, PAGE, "left").join(first, PAGE, "left")
    has_rows = F.col("first_key").isNotNull()
    nk = F.coalesce("known_keys", F.lit(0)).cast("bigint")
    state = st.select(
        *PAGE, "completed",
        F.when(has_rows, F.greatest("posts_scraped", nk)).otherwise(F.col("posts_scraped")).alias("posts_scraped"),
        "comments_scraped",
        F.when(has_rows & (F.col("last_seen_post_id") == ""), F.col("first_key"))
         .otherwise(F.col("last_seen_post_id")).alias("last_seen_post_id"),
        "last_scraped_at", "in_registry", nk.alias("known_keys"))
    return state, known


def select_new_posts(keys: DataFrame, state: DataFrame, known: DataFrame, stop_at_cursor: bool = True) -> DataFrame:
    """New posts of each fetch, judged alone against ``state``: empty keys
    removed first, items at or after the cursor dropped, known keys dropped.

    The cut is a window minimum per fetch; a fetch is one page of results, so
    each window group is bounded by the collector's page size.
    """
    k = keys.where(F.col("post_key") != "")
    if stop_at_cursor:
        k = k.join(state.select(*PAGE, F.col("last_seen_post_id").alias("cursor")), PAGE, "left")
        c = F.coalesce(F.col("cursor"), F.lit(""))
        at_cursor = (c != "") & (F.col("post_key") == c)
        cut = F.min(F.when(at_cursor, F.col("feed_pos"))).over(Window.partitionBy("platform", "fetch_id"))
        k = k.withColumn("_cut", cut).where(F.col("_cut").isNull() | (F.col("feed_pos") < F.col("_cut")))
    return (k.join(known.select(*PAGE, "post_key"), [*PAGE, "post_key"], "left_anti")
            .select(*PAGE, "fetch_id", "feed_pos", "post_key"))


def fetch_list(rows: DataFrame) -> DataFrame:
    """One row per post fetch with its time and first key ('' when the first
    item does not parse). ``rows`` holds every landed row, ``post_key`` null
    for unparsable items."""
    return rows.groupBy(*PAGE, "fetch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.min(F.struct("feed_pos", F.coalesce("post_key", F.lit("")).alias("k"))).alias("_first")
    ).select(*PAGE, "fetch_id", "fetched_at", F.col("_first.k").alias("first_key"))


def boundary_found(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Per fetch, whether it reached the page's cursor (true for an empty cursor)."""
    fetches = rows.select(*PAGE, "fetch_id").distinct()
    cur = state.select(*PAGE, F.col("last_seen_post_id").alias("cursor"))
    hits = (rows.where(F.col("post_key").isNotNull()).join(cur, PAGE)
            .groupBy(*PAGE, "fetch_id").agg(F.bool_or(F.col("post_key") == F.col("cursor")).alias("hit")))
    c = F.coalesce("cursor", F.lit(""))
    return (fetches.join(cur, PAGE, "left").join(hits, [*PAGE, "fetch_id"], "left")
            .select(*PAGE, "fetch_id", c.alias("cursor"),
                    ((c == "") | F.coalesce("hit", F.lit(False))).alias("boundary_found")))


def pending_pages(brand_pages: DataFrame, page_state: DataFrame) -> DataFrame:
    """Registry pages whose state row is missing or not marked complete."""
    reg = brand_pages.groupBy(*PAGE).agg(F.min("url").alias("url"))
    st = page_state.groupBy(*PAGE).agg(F.bool_or(F.coalesce("completed", F.lit(False))).alias("done"))
    return (reg.join(st.withColumn("state_found", F.lit(True)), PAGE, "left")
            .where(~F.coalesce("done", F.lit(False)))
            .select(*PAGE, "url", F.coalesce("state_found", F.lit(False)).alias("state_found")))


def add_backfill_counts(page_state: DataFrame, fb_comments: DataFrame) -> DataFrame:
    """Comments stored by backfills (local load-time form) added to each page's counter."""
    local = F.col("scraped_at").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    added = fb_comments.where(local).groupBy(*PAGE).agg(F.count(F.lit(1)).alias("added"))
    return (page_state.join(added, PAGE, "left").select(
        *PAGE, F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        (F.coalesce("comments_scraped", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("bigint")
        .alias("comments_scraped")))


def exclude_seen(keys: DataFrame, seen_keys: DataFrame) -> DataFrame:
    """Post keys not in the stored known-key set of their page."""
    return (keys.where(F.col("post_key") != "")
            .join(seen_keys.select(*PAGE, "post_key"), [*PAGE, "post_key"], "left_anti")
            .select(*PAGE, "fetch_id", "feed_pos", "post_key"))
