"""Flatten landed items into the staged column layouts.

Inputs are parsed item tables (envelope columns plus the item struct ``j``, see
``sources.raw_items``). Each flattener is one projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions.scalars import (count_or_zero, cut, first_element, first_nonempty,
                                          first_nonzero_count, join_list, json_true, list_size,
                                          local_text, nonempty, or_default)

FB_TEXT_LIMIT = 500
IG_TEXT_LIMIT = 1000
IG_POST_URL = "https://www.instagram.example/p/"


def j(name: str) -> Column:
    return F.col(f"j.{name}")


def flatten_fb_posts(items: DataFrame) -> DataFrame:
    """Facebook post items to the ten staged post columns plus the envelope."""
    posted = F.coalesce(F.when(nonempty(j("time")).isNotNull() & (j("time") != "0"), j("time")),
                        F.when(nonempty(j("timestamp")).isNotNull() & (j("timestamp") != "0"),
                               j("timestamp")),
                        F.lit(""))
    return items.select(
        "fetch_id", "feed_pos", F.lit("Facebook").alias("platform"), "page",
        or_default(j("url")).alias("post_url"),
        first_nonempty(j("postId"), j("id"), default="").alias("post_id"),
        posted.alias("posted_at"),
        cut(or_default(j("text")), FB_TEXT_LIMIT).alias("post_text"),
        count_or_zero(j("likes")).alias("likes"),
        count_or_zero(j("shares")).alias("shares"),
        count_or_zero(j("comments")).alias("comments_count"),
        F.col("fetched_at").alias("scraped_at"))


def flatten_fb_comments(items: DataFrame) -> DataFrame:
    """Facebook comment items to staged comment columns plus the envelope."""
    return items.select(
        "fetch_id", "feed_pos", F.lit("Facebook").alias("platform"), "page", "post_url",
        first_nonempty(j("commentId"), j("id"), default="").alias("comment_id"),
        first_nonempty(j("profileName"), j("author"), default="Unknown").alias("comment_author"),
        first_nonempty(j("date"), default="").alias("comment_date"),
        cut(or_default(j("text")), FB_TEXT_LIMIT).alias("comment_text"),
        first_nonzero_count(j("likesCount"), j("likes")).alias("comment_likes"),
        F.col("fetched_at").alias("scraped_at"))


def flatten_fb_comments_backfill(items: DataFrame, post_ids: DataFrame, how: str = "left") -> DataFrame:
    """The backfill variant: no text cut, likes from likesCount only, numbered IDs
    when missing, the date falling back to timestamp and then the load time.

    ``post_ids`` has (post_url, post_id). With ``how="left"`` every comment row
    is kept ('' when its URL has no post); with ``how="inner"`` only comments of
    the given posts, once per post row.
    """
    df = items.join(post_ids, "post_url", how)
    pid = F.coalesce(F.col("post_id"), F.lit(""))
    numbered = F.when(pid != "", F.format_string("%s_comment_%d", pid, F.col("feed_pos"))) \
                .otherwise(F.format_string("comment_%d", F.col("feed_pos")))
    return df.select(
        "fetch_id", "feed_pos", F.lit("Facebook").alias("platform"), "page",
        pid.alias("post_id"),
        F.coalesce(first_nonempty(j("commentId"), j("id")), numbered).alias("comment_id"),
        first_nonempty(j("profileName"), j("author"), default="Unknown").alias("comment_author"),
        F.coalesce(first_nonempty(j("date"), j("timestamp")), local_text("fetched_at")).alias("comment_date"),
        or_default(j("text")).alias("comment_text"),
        first_nonzero_count(j("likesCount")).alias("comment_likes"),
        F.col("fetched_at").alias("scraped_at"))


def flatten_ig_posts(items: DataFrame) -> DataFrame:
    """Instagram post items to the 21 staged post columns plus the envelope."""
    return items.select(
        "fetch_id", "feed_pos", F.lit("Instagram").alias("platform"), "page",
        or_default(j("id")).alias("post_id"),
        or_default(j("url")).alias("post_url"),
        or_default(j("shortCode")).alias("short_code"),
        or_default(j("type")).alias("type"),
        cut(or_default(j("caption")), IG_TEXT_LIMIT).alias("caption"),
        join_list(j("hashtags")).alias("hashtags"),
        join_list(j("mentions")).alias("mentions"),
        first_nonempty(j("timestamp"), default="").alias("posted_at"),
        count_or_zero(j("likesCount")).alias("likes"),
        count_or_zero(j("commentsCount")).alias("comments_count"),
        or_default(j("ownerFullName")).alias("owner_name"),
        or_default(j("ownerUsername")).alias("owner_username"),
        or_default(j("ownerId")).alias("owner_id"),
        list_size(j("images")).alias("image_count"),
        first_element(j("images")).alias("first_image_url"),
        json_true(j("isCommentsDisabled")).alias("comments_disabled"),
        list_size(j("childPosts")).alias("child_posts_count"),
        or_default(j("firstComment")).alias("first_comment"),
        F.col("fetched_at").alias("scraped_at"))


def _embedded(items: DataFrame) -> DataFrame:
    """One row per embedded comment, with its 0-based position as comment_pos."""
    return items.select(
        "fetch_id", "feed_pos", "page", "fetched_at",
        or_default(j("id")).alias("post_id"), or_default(j("url")).alias("post_url"),
        F.posexplode(j("latestComments")).alias("comment_pos", "c"))


def _c(name: str) -> Column:
    return F.col(f"c.{name}")


def _common_comment_columns() -> list[Column]:
    return [
        cut(or_default(_c("text")), IG_TEXT_LIMIT).alias("comment_text"),
        json_true(_c("owner.is_verified")).alias("is_verified"),
        json_true(_c("owner.is_private")).alias("is_private"),
        count_or_zero(_c("likesCount")).alias("comment_likes"),
        count_or_zero(_c("repliesCount")).alias("replies_count"),
        or_default(_c("timestamp")).alias("comment_posted_at"),
        F.col("fetched_at").alias("scraped_at"),
    ]


IG_COMMENT_COLUMNS = [
    "fetch_id", "feed_pos", "comment_pos", "platform", "page", "post_id", "post_url", "comment_id",
    "comment_url", "comment_text", "author_username", "author_full_name", "author_id",
    "author_fbid", "author_profile_pic_url", "is_verified", "is_private", "comment_likes",
    "replies_count", "comment_posted_at", "scraped_at"]


def explode_ig_comments(items: DataFrame) -> DataFrame:
    """One staged comment row per comment embedded in an Instagram post item.
    Nested owner fields win over flat ones; a comment without id is numbered."""
    df = _embedded(items)
    out = df.select(
        "fetch_id", "feed_pos", F.col("comment_pos").cast("int").alias("comment_pos"),
        F.lit("Instagram").alias("platform"), "page", "post_id", "post_url",
        F.coalesce(_c("id"), F.format_string("%s_comment_%d", F.col("post_id"), F.col("comment_pos")))
         .alias("comment_id"),
        or_default(_c("commentUrl")).alias("comment_url"),
        F.coalesce(nonempty(_c("owner.username")), _c("ownerUsername"), F.lit("Unknown"))
         .alias("author_username"),
        or_default(_c("owner.full_name")).alias("author_full_name"),
        F.coalesce(_c("owner.id"), _c("ownerId"), F.lit("")).alias("author_id"),
        or_default(_c("owner.fbid_v2")).alias("author_fbid"),
        F.coalesce(nonempty(_c("owner.profile_pic_url")), _c("ownerProfilePicUrl"), F.lit(""))
         .alias("author_profile_pic_url"),
        *_common_comment_columns())
    return out.select(*IG_COMMENT_COLUMNS)


def explode_ig_comments_refresh(items: DataFrame) -> DataFrame:
    """The comment-reload variant: built comment URLs, flat author fields, name and
    ID fallbacks, and no numbered IDs."""
    df = _embedded(items)
    cid = or_default(_c("id"))
    out = df.select(
        "fetch_id", "feed_pos", F.col("comment_pos").cast("int").alias("comment_pos"),
        F.lit("Instagram").alias("platform"), "page", "post_id", "post_url",
        cid.alias("comment_id"),
        F.concat(F.lit(IG_POST_URL), F.col("post_id"), F.lit("#comment_"), cid).alias("comment_url"),
        or_default(_c("ownerUsername")).alias("author_username"),
        F.coalesce(nonempty(_c("owner.full_name")), _c("owner.username"), F.lit("")).alias("author_full_name"),
        F.coalesce(_c("owner.id"), _c("ownerUsername"), F.lit("")).alias("author_id"),
        or_default(_c("owner.fbid_v2")).alias("author_fbid"),
        or_default(_c("ownerProfilePicUrl")).alias("author_profile_pic_url"),
        *_common_comment_columns())
    return out.select(*IG_COMMENT_COLUMNS)


def fb_post_key() -> Column:
    """Facebook cursor key: postId, id or url, the first present and not ''; else ''."""
    return first_nonempty(j("postId"), j("id"), j("url"), default="")


def ig_post_key() -> Column:
    """Instagram cursor key: id, shortCode or url, the first present and not ''; else ''."""
    return first_nonempty(j("id"), j("shortCode"), j("url"), default="")


def post_keys(fb_items: DataFrame, ig_items: DataFrame) -> DataFrame:
    """The cursor key of every parsed post item of both platforms."""
    fb = fb_items.select(F.lit("Facebook").alias("platform"), "page", "fetch_id", "feed_pos",
                         fb_post_key().alias("post_key"))
    ig = ig_items.select(F.lit("Instagram").alias("platform"), "page", "fetch_id", "feed_pos",
                         ig_post_key().alias("post_key"))
    return fb.unionByName(ig)


def posts_eligible_for_comments(fb_posts: DataFrame, ig_posts: DataFrame) -> DataFrame:
    """Flattened posts with ``eligible``: Facebook needs a URL, Instagram a URL and an ID."""
    cols = ["platform", "fetch_id", "feed_pos", "post_id", "post_url"]
    fb = fb_posts.select(*cols, (F.col("post_url") != "").alias("eligible"))
    ig = ig_posts.select(*cols, ((F.col("post_url") != "") & (F.col("post_id") != "")).alias("eligible"))
    return fb.unionByName(ig)


def attach_parent_post(comment_items: DataFrame, fb_posts: DataFrame) -> DataFrame:
    """Stamp comment rows with the ID and page of the requested post, by URL.

    The parent list is one row per distinct post, which AQE broadcasts when it
    is small at runtime; otherwise the sort-merge join splits the viral post's
    skewed partition.
    """
    parents = (fb_posts.where((F.col("post_url") != "") & (F.col("post_id") != ""))
               .select("post_url", "post_id", F.col("page").alias("post_page")).distinct())
    return (comment_items.select("fetch_id", "feed_pos", "post_url", F.col("page").alias("comment_page"))
            .join(parents, "post_url", "inner")
            .select("fetch_id", "feed_pos", "post_url", "post_id", "post_page", "comment_page"))


def latest_fetch(items: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the fetch with the greatest (fetched_at, fetch_id): one row
    per key with ``fetch_id``. A partial max per key, so no group is gathered."""
    return (items.groupBy(key)
            .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_m"))
            .select(key, F.col("_m.fetch_id").alias("fetch_id")))


def latest_comment_items(comment_items: DataFrame) -> DataFrame:
    """Comment items of the latest comment fetch of each post URL."""
    latest = latest_fetch(comment_items, "post_url")
    return comment_items.join(latest, ["post_url", "fetch_id"], "left_semi")


def rank_in_fetch(items: DataFrame, limit: int | None = None) -> DataFrame:
    """0-based rank of each item within its fetch by feed_pos; with ``limit``,
    only the first ``limit`` items of each fetch.

    The limit filters on ``row_number()`` itself, so Spark plans a
    WindowGroupLimit that keeps the first rows of each fetch on the map side
    before the shuffle: a comment fetch of a viral post can be unbounded, and
    only ``limit`` of its rows travel.
    """
    w = Window.partitionBy("fetch_id").orderBy("feed_pos")
    ranked = items.withColumn("_rn", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("_rn") <= limit)
    return ranked.withColumn("rank", (F.col("_rn") - 1).cast("int")).drop("_rn")


def payload_field_census(kind_items: dict[str, DataFrame]) -> DataFrame:
    """Top-level key counts per kind, plus a '*' row (parsable and unparsable
    items) and, for Instagram, the posts with embedded comments.

    ``kind_items`` maps a kind to all of its rows with ``item``, ``parsed`` and ``j``.
    """
    parts = []
    for kind, df in kind_items.items():
        ok = df.where("parsed")
        entries = ok.select(F.explode(F.from_json("item", "map<string,string>")).alias("field", "value"))
        per_key = entries.groupBy("field").agg(
            F.count(F.lit(1)).alias("items"), F.count("value").alias("non_null"))
        parts.append(per_key.select(F.lit(kind).alias("kind"), "field", "items", "non_null"))
        star = df.agg(F.count_if(F.col("parsed")).alias("items"),
                      F.count_if(~F.col("parsed")).alias("non_null"))
        parts.append(star.select(F.lit(kind).alias("kind"), F.lit("*").alias("field"), "items", "non_null"))
        if kind == "ig_post":
            n = F.coalesce(F.size(j("latestComments")), F.lit(0))
            emb = ok.agg(F.count_if(n > 0).alias("items"), F.coalesce(F.sum(n), F.lit(0)).alias("non_null"))
            parts.append(emb.select(F.lit(kind).alias("kind"), F.lit("latestComments[]").alias("field"),
                                    "items", "non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "field", F.col("items").cast("bigint"), F.col("non_null").cast("bigint"))
