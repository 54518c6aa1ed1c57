"""Loader jobs: state queries, the incremental and full loads, comment backfill
and reload, staged appends and the full refresh.

Jobs that write keep their rows in a fresh warehouse folder under the session's
shared checkpoint folder, layered over the read-only tables of ``base_dir``
(see ``sources.store``): rows first, state after, one published version.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.scalars import strip_point_zero
from brandpulse.operators import flatten as fl
from brandpulse.operators import loads as ld
from brandpulse.operators import state as stt
from brandpulse.operators.incremental import apply_fetches
from brandpulse.plans.common import union_all
from brandpulse.session import checkpoint_root, new_run_dir
from brandpulse.sources.raw_items import KINDS, parse_chosen, with_parsed
from brandpulse.sources.registry import brand_page_registry as registry_table
from brandpulse.sources.store import Store
from brandpulse.sources.tables import STAGED_TABLES, read_table

PAGE = stt.PAGE
FULL_LOAD_POST_CAP = 50
FULL_LOAD_COMMENT_CAP = 50
BACKFILL_OFFSET = 33


class Inputs:
    """Everything a loader run reads, from a store (published state) or a folder.

    Tables are opened on first use, so a job only touches what it reads."""

    def __init__(self, spark: SparkSession, base_dir: str, store: Store | None = None):
        self.spark, self.base_dir, self.store = spark, base_dir, store

    def _staged(self, name: str) -> DataFrame:
        return self.store.staged(name) if self.store else read_table(self.spark, self.base_dir, name)

    def _state(self, name: str) -> DataFrame:
        return self.store.state(name) if self.store else read_table(self.spark, self.base_dir, name)

    @cached_property
    def brand_pages(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "brand_pages")

    @cached_property
    def page_state(self) -> DataFrame:
        return self._state("page_state")

    @cached_property
    def seen_keys(self) -> DataFrame:
        return self._state("seen_keys")

    @cached_property
    def fb_posts(self) -> DataFrame:
        return self._staged("staged_fb_posts")

    @cached_property
    def ig_posts(self) -> DataFrame:
        return self._staged("staged_ig_posts")

    @cached_property
    def fb_comments(self) -> DataFrame:
        return self._staged("staged_fb_comments")

    @cached_property
    def ig_comments(self) -> DataFrame:
        return self._staged("staged_ig_comments")

    @cached_property
    def fb_landed(self) -> DataFrame:
        """Every landed Facebook post row as it is."""
        return read_table(self.spark, self.base_dir, KINDS["fb_post"][0])

    @cached_property
    def ig_landed(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, KINDS["ig_post"][0])

    @cached_property
    def comments_landed(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, KINDS["fb_comment"][0])

    @cached_property
    def fb_items(self) -> DataFrame:
        """Every landed Facebook post row, with parsed and j."""
        return with_parsed(self.fb_landed, KINDS["fb_post"][1])

    @cached_property
    def ig_items(self) -> DataFrame:
        return with_parsed(self.ig_landed, KINDS["ig_post"][1])

    @cached_property
    def comment_items(self) -> DataFrame:
        return with_parsed(self.comments_landed, KINDS["fb_comment"][1])


def inputs_of(spark: SparkSession, base_dir: str, store: Store | None = None,
              fb_rows: DataFrame | None = None, ig_rows: DataFrame | None = None) -> Inputs:
    """Inputs of a run; ``fb_rows`` / ``ig_rows`` replace the landed post tables
    (a stream's micro-batch)."""
    inp = Inputs(spark, base_dir, store)
    if fb_rows is not None:
        inp.__dict__["fb_landed"] = fb_rows
    if ig_rows is not None:
        inp.__dict__["ig_landed"] = ig_rows
    return inp


def post_places(inp: Inputs) -> DataFrame:
    """Where and when every post row landed. Parses nothing."""
    return union_all([rows.select(F.lit(platform).alias("platform"), "page", "fetch_id", "feed_pos", "fetched_at")
                      for platform, rows in (("Facebook", inp.fb_landed), ("Instagram", inp.ig_landed))])


def post_rows(inp: Inputs) -> DataFrame:
    """Every landed post row with its key (null when the item does not parse)."""
    fb = inp.fb_items.select(F.lit("Facebook").alias("platform"), "page", "fetch_id", "feed_pos", "fetched_at",
                             F.when(F.col("parsed"), fl.fb_post_key()).alias("post_key"))
    ig = inp.ig_items.select(F.lit("Instagram").alias("platform"), "page", "fetch_id", "feed_pos", "fetched_at",
                             F.when(F.col("parsed"), fl.ig_post_key()).alias("post_key"))
    return fb.unionByName(ig)


def keys_of(inp: Inputs) -> DataFrame:
    return post_rows(inp).where(F.col("post_key").isNotNull()).drop("fetched_at")


#: Noted in the log by runs whose published state covers all stored posts.
SEEDED = "state:seeded"


def seeded(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    normalized = stt.normalize_state(inp.brand_pages, inp.page_state)
    existing = stt.existing_keys(inp.fb_posts, inp.ig_posts)
    return stt.seed_state(normalized, inp.seen_keys, existing)


@dataclass
class NewRows:
    fb_posts: DataFrame
    ig_posts: DataFrame
    fb_comments: DataFrame
    ig_comments: DataFrame


def rows_for(inp: Inputs, chosen: DataFrame, comment_cap: int | None = None) -> NewRows:
    """Flattened post rows of the chosen items and only their comments. Other items are not parsed."""
    fb = fl.flatten_fb_posts(parse_chosen(ld.pick_items(inp.fb_landed, chosen, "Facebook"), "fb_post"))
    ig_items = parse_chosen(ld.pick_items(inp.ig_landed, chosen, "Instagram"), "ig_post")
    comments = parse_chosen(ld.comment_items_for_posts(fb, inp.comments_landed, comment_cap), "fb_comment")
    return NewRows(
        fb_posts=fb, ig_posts=fl.flatten_ig_posts(ig_items),
        fb_comments=ld.fb_comments_for_posts(fb, comments),
        ig_comments=fl.explode_ig_comments(ig_items))


def per_page_counts(rows: NewRows) -> DataFrame:
    """Posts and comments per (platform, page) of a set of new rows."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*PAGE).agg(F.count(F.lit(1)).alias(name))
    posts = union_all([count(rows.fb_posts, "n"), count(rows.ig_posts, "n")]).withColumnRenamed("n", "posts")
    comments = union_all([count(rows.fb_comments, "n"), count(rows.ig_comments, "n")]) \
        .withColumnRenamed("n", "comments")
    return posts.join(comments, PAGE, "full_outer").select(
        *PAGE, F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"))


def write_rows(store: Store, rows: NewRows, batch_id: int) -> list[str]:
    store.write_batch("staged", "staged_fb_posts", ld.staged_fb_posts_rows(rows.fb_posts), batch_id)
    store.write_batch("staged", "staged_ig_posts", ld.staged_ig_posts_rows(rows.ig_posts), batch_id)
    store.write_batch("staged", "staged_fb_comments", ld.staged_fb_comments_rows(rows.fb_comments), batch_id)
    store.write_batch("staged", "staged_ig_comments", ld.staged_ig_comments_rows(rows.ig_comments), batch_id)
    return list(STAGED_TABLES)


def appended_counts(store: Store, batch_id: int) -> DataFrame:
    """Rows a batch appended, per page, read back from the written partitions."""
    def part(table: str) -> DataFrame:
        return (store.spark.read.parquet(f"{store.root}/staged/{table}")
                .where(F.col("batch_id") == batch_id).groupBy(*PAGE).agg(F.count(F.lit(1)).alias("n")))
    posts = union_all([part("staged_fb_posts"), part("staged_ig_posts")]).withColumnRenamed("n", "new_posts")
    comments = union_all([part("staged_fb_comments"), part("staged_ig_comments")]) \
        .withColumnRenamed("n", "new_comments")
    return posts.join(comments, PAGE, "full_outer")


STATE_COLUMNS = ["platform", "page", "completed", "posts_scraped", "comments_scraped", "last_seen_post_id",
                 "last_scraped_at"]


# ---- state queries ----------------------------------------------------------------
def normalize_state(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = inputs_of(spark, base_dir)
    return stt.normalize_state(inp.brand_pages, inp.page_state)


def existing_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = inputs_of(spark, base_dir)
    return stt.existing_keys(inp.fb_posts, inp.ig_posts)


def seed_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed the state from stored posts; writes the merged known-key set and
    returns the seeded state with the size of each page's known set."""
    inp = inputs_of(spark, base_dir)
    state, known = seeded(inp)
    out = new_run_dir(spark, "seed_state")
    known.write.mode("overwrite").parquet(f"{out}/seen_keys")
    state.write.mode("overwrite").parquet(f"{out}/page_state")
    return spark.read.parquet(f"{out}/page_state").select(
        *PAGE, "last_seen_post_id", "posts_scraped", "known_keys")


def select_new_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """New posts of each fetch against the seeded state, stopping at the cursor."""
    inp = inputs_of(spark, base_dir)
    state, known = seeded(inp)
    return stt.select_new_posts(keys_of(inp), state, known, stop_at_cursor=True)


def select_new_posts_unpinned(spark: SparkSession, base_dir: str) -> DataFrame:
    """New posts of each fetch by the known-key set alone."""
    inp = inputs_of(spark, base_dir)
    state, known = seeded(inp)
    return stt.select_new_posts(keys_of(inp), state, known, stop_at_cursor=False)


def boundary_found(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = inputs_of(spark, base_dir)
    state, _known = seeded(inp)
    return stt.boundary_found(post_rows(inp), state)


def exclude_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = inputs_of(spark, base_dir)
    return stt.exclude_seen(keys_of(inp), inp.seen_keys)


def pending_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = inputs_of(spark, base_dir)
    return stt.pending_pages(inp.brand_pages, inp.page_state)


def add_backfill_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = inputs_of(spark, base_dir)
    return stt.add_backfill_counts(inp.page_state, inp.fb_comments)


def brand_page_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_table(read_table(spark, base_dir, "brand_pages"))


def post_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = inputs_of(spark, base_dir)
    return ld.page_ordinals(inp.fb_posts).select(*PAGE, "post_id", "batch_id", "feed_pos", "ordinal")


def busiest_page(fb_posts: DataFrame) -> DataFrame:
    """The page with most stored Facebook post rows, ties by page ascending (one row)."""
    return (fb_posts.groupBy("page").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("page").asc()).limit(1).select("page"))


def worklist(fb_posts: DataFrame, page: str | None, offset: int) -> DataFrame:
    ords = ld.page_ordinals(fb_posts)
    chosen = busiest_page(fb_posts) if page is None else fb_posts.sparkSession.createDataFrame(
        [(page,)], "page string")
    return ords.join(chosen, "page", "left_semi").where(F.col("ordinal") >= offset)


def backfill_worklist(spark: SparkSession, base_dir: str, page: str | None = None,
                      offset: int = BACKFILL_OFFSET) -> DataFrame:
    """One page's stored posts after the first ``offset``, in stored order."""
    inp = inputs_of(spark, base_dir)
    w = worklist(inp.fb_posts, page, offset)
    has_url = F.col("post_url").isNotNull() & (F.col("post_url") != "")
    return w.select("ordinal", "post_id", "post_url", "batch_id", "feed_pos", has_url.alias("has_url"))


def uncommented_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored Facebook posts reporting comments with none stored."""
    inp = inputs_of(spark, base_dir)
    posts = inp.fb_posts.where(F.col("post_id").isNotNull() & (F.col("post_id") != ""))
    per_post = posts.groupBy("post_id").agg(
        F.max("comments_count").alias("comments_count"),
        F.count(F.lit(1)).alias("stored_rows"),
        F.max_by(F.struct("page", "post_url"), F.struct("scraped_at", "batch_id")).alias("_l"))
    commented = inp.fb_comments.select(strip_point_zero("post_id").alias("post_id")).distinct()
    return (per_post.where(F.col("comments_count") > 0)
            .join(commented, "post_id", "left_anti")
            .select("post_id", F.col("_l.page").alias("page"), F.col("_l.post_url").alias("post_url"),
                    "comments_count", "stored_rows"))


def advance_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply each page's earliest post fetch to the seeded state."""
    checkpoint_root(spark)
    inp = inputs_of(spark, base_dir)
    state, known = seeded(inp)
    rows = post_rows(inp)
    first = (rows.groupBy(*PAGE).agg(F.min(F.struct("fetched_at", "fetch_id")).alias("_m"))
             .select(*PAGE, F.col("_m.fetch_id").alias("fetch_id")))
    rows = rows.join(first, [*PAGE, "fetch_id"], "left_semi")
    outcome = apply_fetches(rows, state.select(*PAGE, "last_seen_post_id"), known)
    counts = per_page_counts(rows_for(inp, outcome.new_items))
    n_known = outcome.known.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("k"))
    out = (state.join(outcome.state.select(*PAGE, F.col("last_seen_post_id").alias("cur"), "last_fetched_at",
                                           "fetches"), PAGE, "left")
           .join(counts, PAGE, "left").join(n_known, PAGE, "left"))
    return out.select(
        *PAGE, F.coalesce("cur", "last_seen_post_id").alias("last_seen_post_id"),
        (F.col("posts_scraped") + F.coalesce("posts", F.lit(0))).cast("bigint").alias("posts_scraped"),
        (F.col("comments_scraped") + F.coalesce("comments", F.lit(0))).cast("bigint").alias("comments_scraped"),
        F.when(F.coalesce("fetches", F.lit(0)) > 0, F.col("last_fetched_at"))
         .otherwise(F.col("last_scraped_at")).alias("last_scraped_at"),
        F.coalesce("k", F.lit(0)).cast("bigint").alias("known_keys"))


# ---- loads ----------------------------------------------------------------------
def run_incremental(spark: SparkSession, base_dir: str, store: Store, batch_id: int | None = None,
                    fb_rows: DataFrame | None = None, ig_rows: DataFrame | None = None,
                    marks: tuple[str, ...] = ()) -> int:
    """One incremental run into ``store``; returns its batch id.

    ``fb_rows`` / ``ig_rows`` limit the run to some landed post rows, as a
    stream's micro-batch does. A retry with the same ``batch_id`` overwrites
    that batch's partitions before publishing it once. ``marks`` are noted in the log with it.
    State is seeded from the stored posts unless the last change to them was such a run,
    whose state has them all; applying the same fetches again then changes nothing.
    """
    checkpoint_root(spark)
    inp = inputs_of(spark, base_dir, store, fb_rows, ig_rows)
    changes = [e for e in store.log() if e.action != "build"]
    if changes and SEEDED in changes[-1].tables:
        state, known = stt.normalize_state(inp.brand_pages, inp.page_state), inp.seen_keys
    else:
        state, known = seeded(inp)
    reg = stt.registry_pages(inp.brand_pages)
    rows = post_rows(inp).join(reg, PAGE, "left_semi")
    outcome = apply_fetches(rows, state.select(*PAGE, "last_seen_post_id"), known)
    new = rows_for(inp, outcome.new_items)
    if batch_id is None:
        batch_id = store.next_batch_id(STAGED_TABLES)
    tables = write_rows(store, new, batch_id)
    counts = appended_counts(store, batch_id)
    next_state = (state.join(outcome.state.select(*PAGE, F.col("last_seen_post_id").alias("cur"),
                                                  "last_fetched_at", "fetches"), PAGE, "left")
                  .join(counts, PAGE, "left")
                  .select(*PAGE, F.lit(False).alias("completed"),
                          (F.col("posts_scraped") + F.coalesce("new_posts", F.lit(0))).cast("bigint")
                          .alias("posts_scraped"),
                          (F.col("comments_scraped") + F.coalesce("new_comments", F.lit(0))).cast("bigint")
                          .alias("comments_scraped"),
                          F.coalesce("cur", "last_seen_post_id").alias("last_seen_post_id"),
                          F.when(F.coalesce("fetches", F.lit(0)) > 0, F.col("last_fetched_at"))
                           .otherwise(F.col("last_scraped_at")).alias("last_scraped_at")))
    store.write_batch("state", "page_state", next_state.select(*STATE_COLUMNS), batch_id)
    store.write_batch("state", "seen_keys", outcome.known, batch_id)
    store.write_batch("reports", "fetch_boundaries",
                      outcome.fetches.select(*PAGE, "fetch_id", "cursor_before", "boundary_found"), batch_id)
    store.publish(batch_id, "append", tables + ["state:page_state", "state:seen_keys", SEEDED, *marks])
    return batch_id


def load_result(store: Store, batch_ids: list[int], brand_pages: DataFrame) -> DataFrame:
    """One row per registry page: rows appended by the given batches and the state after them."""
    parts = [appended_counts(store, b) for b in batch_ids]
    if parts:
        counts = union_all(parts).groupBy(*PAGE).agg(
            F.sum("new_posts").alias("new_posts"), F.sum("new_comments").alias("new_comments"))
    else:
        counts = store.spark.createDataFrame([], "platform string, page string, new_posts long, new_comments long")
    state = store.state("page_state")
    reg = stt.registry_pages(brand_pages)
    return (reg.join(counts, PAGE, "left").join(state, PAGE, "left")
            .select(*PAGE, F.coalesce("new_posts", F.lit(0)).cast("bigint").alias("new_posts"),
                    F.coalesce("new_comments", F.lit(0)).cast("bigint").alias("new_comments"),
                    "last_seen_post_id", "posts_scraped", "comments_scraped"))


def incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One incremental run over all landed post fetches of the registry pages."""
    store = Store(spark, base_dir, new_run_dir(spark, "incremental_load"))
    b = run_incremental(spark, base_dir, store)
    return load_result(store, [b], read_table(spark, base_dir, "brand_pages"))


def incremental_load_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incremental run driven as a stream over the landed post items."""
    from brandpulse.streaming.incremental_stream import run_stream, stream_result
    store = Store(spark, base_dir, new_run_dir(spark, "incremental_load_stream"))
    run_stream(spark, base_dir, base_dir, store)
    return stream_result(spark, base_dir, store)


def run_full_load(spark: SparkSession, base_dir: str, store: Store, post_cap: int | None = FULL_LOAD_POST_CAP,
                  comment_cap: int | None = FULL_LOAD_COMMENT_CAP) -> int:
    """Load every pending page's latest fetch and mark it complete: its first ``post_cap`` posts, and the
    first ``comment_cap`` comments of each Facebook post. None takes all."""
    inp = inputs_of(spark, base_dir, store)
    pending = stt.pending_pages(inp.brand_pages, inp.page_state)
    rows = post_places(inp).join(pending.select(*PAGE), PAGE, "left_semi")
    latest = ld.latest_fetch_per_page(rows)
    chosen = fl.rank_in_fetch(rows.join(latest, [*PAGE, "fetch_id"], "left_semi"), post_cap).select(
        "platform", "fetch_id", "feed_pos")
    new = rows_for(inp, chosen, comment_cap=comment_cap)
    batch_id = store.next_batch_id(STAGED_TABLES)
    tables = write_rows(store, new, batch_id)
    counts = appended_counts(store, batch_id)
    fetched = rows.join(latest, [*PAGE, "fetch_id"], "left_semi").groupBy(*PAGE).agg(
        F.max("fetched_at").alias("fetched_at"))
    old = inp.page_state.dropDuplicates(PAGE)
    loaded = (pending.select(*PAGE).join(old, PAGE, "left").join(counts, PAGE, "left").join(fetched, PAGE, "left")
              .select(*PAGE, F.lit(True).alias("completed"),
                      F.coalesce("new_posts", F.lit(0)).cast("bigint").alias("posts_scraped"),
                      (F.coalesce("comments_scraped", F.lit(0)) + F.coalesce("new_comments", F.lit(0)))
                      .cast("bigint").alias("comments_scraped"),
                      F.coalesce("last_seen_post_id", F.lit("")).alias("last_seen_post_id"),
                      F.coalesce("fetched_at", "last_scraped_at").alias("last_scraped_at")))
    untouched = old.join(pending.select(*PAGE), PAGE, "left_anti").select(*STATE_COLUMNS)
    store.write_batch("state", "page_state", loaded.unionByName(untouched), batch_id)
    store.publish(batch_id, "append", tables + ["state:page_state"])
    return batch_id


def full_load(spark: SparkSession, base_dir: str, post_cap: int | None = FULL_LOAD_POST_CAP,
              comment_cap: int | None = FULL_LOAD_COMMENT_CAP) -> DataFrame:
    """Full loader run over the pages not yet completed, with the limits of ``run_full_load``."""
    store = Store(spark, base_dir, new_run_dir(spark, "full_load"))
    inp = inputs_of(spark, base_dir, store)
    pending = stt.pending_pages(inp.brand_pages, inp.page_state).select(*PAGE)
    b = run_full_load(spark, base_dir, store, post_cap, comment_cap)
    counts = appended_counts(store, b)
    return (pending.join(counts, PAGE, "left")
            .select(*PAGE, F.coalesce("new_posts", F.lit(0)).cast("bigint").alias("posts_loaded"),
                    F.coalesce("new_comments", F.lit(0)).cast("bigint").alias("comments_loaded"),
                    F.lit(True).alias("completed")))


def backfill_rows(inp: Inputs, page: str | None, offset: int) -> DataFrame:
    """Backfilled comments for one page's stored posts after ``offset``."""
    w = worklist(inp.fb_posts, page, offset).where(F.col("post_url").isNotNull() & (F.col("post_url") != ""))
    latest = fl.latest_fetch(inp.comment_items, "post_url")
    items = inp.comment_items.join(latest, ["post_url", "fetch_id"], "left_semi").where("parsed")
    posts = w.select("post_url", "post_id")
    return fl.flatten_fb_comments_backfill(items, posts, how="inner")


def comment_backfill(spark: SparkSession, base_dir: str, page: str | None = None,
                     offset: int = BACKFILL_OFFSET) -> DataFrame:
    """Backfill one page's comments after the row offset; append them and add
    their count to the page's comment counter."""
    store = Store(spark, base_dir, new_run_dir(spark, "comment_backfill"))
    inp = inputs_of(spark, base_dir, store)
    rows = backfill_rows(inp, page, offset)
    batch_id = store.next_batch_id(STAGED_TABLES)
    local = F.date_format(F.from_utc_timestamp(F.to_utc_timestamp("scraped_at", F.current_timezone()),
                                               "+05:00"), "yyyy-MM-dd HH:mm:ss")
    store.write_batch("staged", "staged_fb_comments", ld.staged_fb_comments_rows(rows, local), batch_id)
    added = (spark.read.parquet(f"{store.root}/staged/staged_fb_comments").where(F.col("batch_id") == batch_id)
             .groupBy(*PAGE).agg(F.count(F.lit(1)).alias("added")))
    st = inp.page_state.dropDuplicates(PAGE).join(added, PAGE, "left").select(
        *PAGE, "completed", "posts_scraped",
        (F.coalesce("comments_scraped", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("bigint")
        .alias("comments_scraped"), "last_seen_post_id", "last_scraped_at")
    store.write_batch("state", "page_state", st, batch_id)
    store.publish(batch_id, "append", ["staged_fb_comments", "state:page_state"])
    return rows.select(*PAGE, "post_id", "comment_id", "comment_author", "comment_date", "comment_text",
                       "comment_likes", "scraped_at")


def reload_post_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored comments of posts whose URL was fetched for comments
    more than once with the latest fetch; other posts' comments stay as they are.

    Many posts have no id, so '' names none of them. Of the comments stored without a post id, only those
    that a fetch of the post's own URL has shown are replaced.

    The new table is written at a new batch and published as a replacement, so
    no plan reads and overwrites the same path."""
    store = Store(spark, base_dir, new_run_dir(spark, "reload_post_comments"))
    inp = inputs_of(spark, base_dir, store)
    fetches = inp.comment_items.groupBy("post_url").agg(F.count_distinct("fetch_id").alias("n"))
    chosen = (inp.fb_posts.join(fetches.where(F.col("n") >= 2), "post_url", "left_semi")
              .select(F.coalesce("post_id", F.lit("")).alias("post_id"), "post_url").distinct())
    named = chosen.where("post_id <> ''").select("post_id").distinct()
    shown = (fl.flatten_fb_comments(inp.comment_items.where("parsed")).where("comment_id <> ''")
             .join(chosen.where("post_id = ''"), "post_url", "left_semi")
             .select(F.lit("").alias("post_id"), F.col("comment_id").alias("comment_id_treated")).distinct())
    kept = (inp.fb_comments.join(named, strip_point_zero(inp.fb_comments["post_id"]) == named["post_id"], "left_anti")
            .join(shown, ["post_id", "comment_id_treated"], "left_anti").select(*inp.fb_comments.columns))
    latest = fl.latest_fetch(inp.comment_items, "post_url")
    items = inp.comment_items.join(latest, ["post_url", "fetch_id"], "left_semi").where("parsed")
    fresh = fl.flatten_fb_comments(items).join(chosen, "post_url")
    batch_id = store.next_batch_id(STAGED_TABLES)
    fresh_rows = ld.staged_fb_comments_rows(fresh).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    table = kept.unionByName(fresh_rows.select(*kept.columns))
    # Rows keep their own batch ids; the partition names the replacement's batch.
    store.write_batch("replaced", "staged_fb_comments", table.withColumnRenamed("batch_id", "row_batch_id"),
                      batch_id)
    store.publish(batch_id, "replace", ["staged_fb_comments"])
    return store.staged("staged_fb_comments")


def append_staged(spark: SparkSession, base_dir: str, batch_id: int = 1) -> DataFrame:
    """Append each Facebook page's latest post fetch to staged_fb_posts as batch
    ``batch_id``; returns the table read back."""
    store = Store(spark, base_dir, new_run_dir(spark, "append_staged"))
    append_latest_fb_posts(spark, base_dir, store, batch_id)
    return store.staged("staged_fb_posts")


def append_latest_fb_posts(spark: SparkSession, base_dir: str, store: Store, batch_id: int) -> bool:
    """Write the batch unless it is empty; True when something was appended."""
    inp = inputs_of(spark, base_dir, store)
    flat = fl.flatten_fb_posts(inp.fb_items.where("parsed")).withColumn("platform", F.lit("Facebook"))
    latest = ld.latest_fetch_per_page(inp.fb_items.withColumn("platform", F.lit("Facebook")))
    batch = flat.join(latest.select("fetch_id"), "fetch_id", "left_semi")
    rows = ld.staged_fb_posts_rows(batch)
    if rows.isEmpty():
        return False
    store.write_batch("staged", "staged_fb_posts", rows, batch_id)
    store.publish(batch_id, "append", ["staged_fb_posts"])
    return True
