"""Building staged rows for a load: new posts, their comments, and the staged
column layouts they are appended in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions.scalars import utc_text
from brandpulse.operators import flatten as fl

FB_POST_STAGED = ["platform", "page", "post_url", "post_id", "posted_at", "post_text", "likes", "shares",
                  "comments_count", "scraped_at", "feed_pos"]
FB_COMMENT_STAGED = ["platform", "page", "post_id", "comment_id_treated", "comment_author", "comment_date",
                     "comment_text", "comment_likes", "scraped_at", "feed_pos"]
IG_POST_STAGED = ["platform", "page", "post_id", "post_url", "short_code", "type", "caption", "hashtags",
                  "mentions", "posted_at", "likes", "comments_count", "owner_name", "owner_username",
                  "owner_id", "image_count", "first_image_url", "comments_disabled", "child_posts_count",
                  "first_comment", "scraped_at", "feed_pos"]
IG_COMMENT_STAGED = ["platform", "page", "post_id", "post_url", "comment_id", "comment_id_old",
                     "comment_id_new", "comment_text", "author_username", "author_id",
                     "author_profile_pic_url", "is_verified", "is_private", "comment_likes",
                     "replies_count", "comment_posted_at", "scraped_at", "feed_pos"]


def staged_fb_posts_rows(flat: DataFrame) -> DataFrame:
    return flat.withColumn("scraped_at", utc_text("scraped_at")).select(*FB_POST_STAGED)


def staged_ig_posts_rows(flat: DataFrame) -> DataFrame:
    return flat.withColumn("scraped_at", utc_text("scraped_at")).select(*IG_POST_STAGED)


def staged_fb_comments_rows(comments: DataFrame, scraped_at=None) -> DataFrame:
    """Flattened Facebook comments with their post's ID and page, in the staged layout."""
    return comments.select(
        "platform", "page", "post_id", F.col("comment_id").alias("comment_id_treated"),
        "comment_author", "comment_date", "comment_text",
        F.col("comment_likes").cast("string").alias("comment_likes"),
        (scraped_at if scraped_at is not None else utc_text("scraped_at")).alias("scraped_at"),
        F.col("feed_pos").cast("int").alias("feed_pos"))


def staged_ig_comments_rows(exploded: DataFrame) -> DataFrame:
    return exploded.select(
        "platform", "page", "post_id", "post_url", "comment_id",
        F.lit(None).cast("string").alias("comment_id_old"), F.lit(None).cast("string").alias("comment_id_new"),
        "comment_text", "author_username", "author_id", "author_profile_pic_url", "is_verified",
        "is_private", "comment_likes", "replies_count", "comment_posted_at",
        utc_text("scraped_at").alias("scraped_at"), F.col("comment_pos").cast("int").alias("feed_pos"))


def pick_items(rows: DataFrame, chosen: DataFrame, platform: str) -> DataFrame:
    """Rows of the chosen (platform, fetch_id, feed_pos) items."""
    keys = chosen.where(F.col("platform") == platform).select("fetch_id", "feed_pos")
    return rows.join(keys, ["fetch_id", "feed_pos"], "left_semi")


def comment_items_for_posts(posts: DataFrame, comment_items: DataFrame, cap: int | None = None) -> DataFrame:
    """Landed comment rows of the latest comment fetch of each post's URL (greatest
    fetched_at, then fetch_id), the first ``cap`` items by feed_pos when given."""
    latest = fl.latest_fetch(comment_items, "post_url")
    fetches = latest.join(posts.select("post_url"), "post_url", "left_semi").select("fetch_id")
    latest = latest.join(fetches, "fetch_id", "left_semi")
    chosen = comment_items.join(latest, ["post_url", "fetch_id"], "left_semi")
    return chosen if cap is None else fl.rank_in_fetch(chosen, cap)


def fb_comments_for_posts(posts: DataFrame, comment_items: DataFrame) -> DataFrame:
    """For each Facebook post row with a URL, the flattened comments of that URL among
    ``comment_items`` (parsed), with the post's ID and page. A repeated post row takes
    the comments again."""
    comments = fl.flatten_fb_comments(comment_items)
    parents = posts.where(F.col("post_url") != "").select(
        "post_url", "post_id", F.col("page").alias("post_page"))
    return (comments.join(parents, "post_url")
            .drop("page").withColumnRenamed("post_page", "page"))


def latest_fetch_per_page(rows: DataFrame) -> DataFrame:
    """(platform, page, fetch_id) of each page's latest post fetch."""
    return (rows.groupBy("platform", "page")
            .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_m"))
            .select("platform", "page", F.col("_m.fetch_id").alias("fetch_id")))


def page_ordinals(staged_posts: DataFrame) -> DataFrame:
    """Position of each stored post row within its page in (batch_id, feed_pos)
    order, from 0 without gaps.

    Computed as the page's row count in earlier batches plus the row number
    inside its own batch. The per-batch counts are one row per (page, batch),
    and a batch of one page is bounded by the loader's fetch size, so no
    window group holds a page's whole history.
    """
    per_batch = staged_posts.groupBy("platform", "page", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("platform", "page").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_batch.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    in_batch = Window.partitionBy("platform", "page", "batch_id").orderBy("feed_pos")
    return (staged_posts.withColumn("_rn", F.row_number().over(in_batch))
            .join(offsets.select("platform", "page", "batch_id", "offset"), ["platform", "page", "batch_id"])
            .withColumn("ordinal", (F.col("offset") + F.col("_rn") - 1).cast("bigint"))
            .drop("_rn", "offset"))
