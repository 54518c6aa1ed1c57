"""Enriched staged tables: the longer rule sets, post types and typed columns.
One projection per table, with no row filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.rules import (classify_campaign_fb_ext, classify_campaign_ig_ext,
                                        classify_intent_ext, classify_post_type, ig_text)
from brandpulse.functions.scalars import exact_bigint, id_bigint, local_ts


def enrich_fb_posts(df: DataFrame) -> DataFrame:
    return df.select(
        "platform", "page", "post_url", "post_id", local_ts("posted_at").alias("posted_at"), "post_text",
        "likes", "shares", "comments_count", local_ts("scraped_at").alias("scraped_at"),
        classify_post_type("post_url").alias("post_type"),
        classify_campaign_fb_ext("post_text").alias("campaign_category"))


def enrich_ig_posts(df: DataFrame) -> DataFrame:
    combined = F.upper(ig_text())
    return df.select(
        "platform", "page", id_bigint("post_id").alias("post_id"), "post_url", "short_code", "type",
        "caption", "hashtags", "mentions", local_ts("posted_at").alias("posted_at"), "likes",
        "comments_count", "owner_name", "owner_username", "owner_id", "image_count", "first_image_url",
        "comments_disabled", "child_posts_count", "first_comment", local_ts("scraped_at").alias("scraped_at"),
        combined.alias("combined_text"), classify_campaign_ig_ext(ig_text()).alias("campaign_category"))


def enrich_fb_comments(df: DataFrame) -> DataFrame:
    return df.select(
        "platform", "page", "post_id", "comment_id_treated", "comment_author",
        local_ts("comment_date").alias("comment_date"), "comment_text",
        exact_bigint("comment_likes").alias("comment_likes"), local_ts("scraped_at").alias("scraped_at"),
        classify_intent_ext("comment_text").alias("comment_intent"))


def enrich_ig_comments(df: DataFrame) -> DataFrame:
    return df.select(
        "platform", "page", id_bigint("post_id").alias("post_id"), "post_url",
        id_bigint(F.translate("comment_id", "'", "")).alias("comment_id"), "comment_text",
        "author_username", "author_id", "author_profile_pic_url", "is_verified", "is_private",
        "comment_likes", "replies_count", local_ts("comment_posted_at").alias("comment_posted_at"),
        local_ts("scraped_at").alias("scraped_at"), classify_intent_ext("comment_text").alias("customer_intent"))


ENRICHERS = {
    "enrich_fb_posts": ("staged_fb_posts", enrich_fb_posts),
    "enrich_ig_posts": ("staged_ig_posts", enrich_ig_posts),
    "enrich_fb_comments": ("staged_fb_comments", enrich_fb_comments),
    "enrich_ig_comments": ("staged_ig_comments", enrich_ig_comments),
}
