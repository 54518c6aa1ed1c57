"""Cleaning and conforming the staged tables for the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.rules import RuleSet, classify, classify_campaign, classify_intent, ig_text
from brandpulse.functions.scalars import (clean_likes, date_key, id_bigint, local_ts,
                                          strip_point_zero)


def labelled_texts(texts: DataFrame, rules: RuleSet, label: str) -> DataFrame:
    """One row per distinct (platform, text) with its label. Labels are computed
    after the distinct, so a text repeated across many posts is tested once."""
    return texts.distinct().withColumn(label, classify(F.col("text"), rules))


def post_texts(fb_posts: DataFrame | None, ig_posts: DataFrame | None) -> DataFrame:
    """(platform, text) of staged posts: Facebook post text; Instagram caption +
    ' ' + hashtags."""
    parts = []
    if fb_posts is not None:
        parts.append(fb_posts.select(F.lit("Facebook").alias("platform"), F.col("post_text").alias("text")))
    if ig_posts is not None:
        parts.append(ig_posts.select(F.lit("Instagram").alias("platform"), ig_text().alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def comment_texts(fb_comments: DataFrame, ig_comments: DataFrame) -> DataFrame:
    return (fb_comments.select(F.lit("Facebook").alias("platform"), F.col("comment_text").alias("text"))
            .unionByName(ig_comments.select(F.lit("Instagram").alias("platform"),
                                            F.col("comment_text").alias("text"))))


def valid_comment(text: str, ts: str) -> Column:
    """Text not null and not '' (no trim) and a non-null date."""
    return F.col(text).isNotNull() & (F.col(text) != "") & F.col(ts).isNotNull()


def filter_valid_comments(df: DataFrame, text: str = "comment_text", ts: str = "comment_date") -> DataFrame:
    """Keep comments that can enter the comment table; rejected rows are dropped."""
    return df.where(valid_comment(text, ts))


def comment_filter_counts(fb_comments: DataFrame, ig_comments: DataFrame) -> DataFrame:
    """Rows in, kept and dropped (no text, no date) per platform."""
    def one(df: DataFrame, platform: str, ts: str) -> DataFrame:
        no_text = F.col("comment_text").isNull() | (F.col("comment_text") == "")
        return df.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(valid_comment("comment_text", ts)).alias("kept"),
            F.count_if(no_text).alias("no_text"),
            F.count_if(~no_text & F.col(ts).isNull()).alias("no_date"),
        ).select(F.lit(platform).alias("platform"), "*")
    return one(fb_comments, "Facebook", "comment_date").unionByName(
        one(ig_comments, "Instagram", "comment_posted_at"))


def conform_posts(fb_posts: DataFrame, ig_posts: DataFrame, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Both platforms' staged posts in one typed shape with campaign label and date key, and the
    columns ``keep`` of the staged rows."""
    def shape(df: DataFrame, text: Column, shares: Column) -> DataFrame:
        return df.select(
            "platform", "page",
            id_bigint("post_id").alias("post_id"),
            classify_campaign(text).alias("campaign_category"),
            date_key("posted_at").alias("date_key"),
            F.col("likes").cast("bigint").alias("likes"),
            shares.cast("bigint").alias("shares"),
            F.col("comments_count").cast("bigint").alias("comments_count"),
            local_ts("posted_at").alias("posted_at"),
            local_ts("scraped_at").alias("scraped_at"), *keep)
    return shape(fb_posts, F.col("post_text"), F.col("shares")).unionByName(
        shape(ig_posts, ig_text(), F.lit(0)))


def conform_comments(fb_comments: DataFrame, ig_comments: DataFrame, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Valid staged comments of both platforms in the comment table's seven columns, and the columns
    ``keep`` of the staged rows."""
    fb = filter_valid_comments(fb_comments, "comment_text", "comment_date").select(
        F.col("comment_id_treated").alias("comment_id"),
        id_bigint(strip_point_zero("post_id")).alias("post_id"),
        date_key("comment_date").alias("date_key"),
        F.lower("comment_author").alias("author_username"),
        classify_intent("comment_text").alias("customer_intent"),
        clean_likes("comment_likes").alias("comment_likes"),
        "platform", *keep)
    ig = filter_valid_comments(ig_comments, "comment_text", "comment_posted_at").select(
        F.col("comment_id").alias("comment_id"),
        id_bigint(strip_point_zero("post_id")).alias("post_id"),
        date_key("comment_posted_at").alias("date_key"),
        F.lower("author_username").alias("author_username"),
        classify_intent("comment_text").alias("customer_intent"),
        F.coalesce(F.col("comment_likes").try_cast("int"), F.lit(0)).alias("comment_likes"),
        "platform", *keep)
    return fb.unionByName(ig)


def staged_comment_layout(fb_comments: DataFrame, ig_comments: DataFrame) -> DataFrame:
    """Both staged comment tabs in one loaders' layout, values kept as text.

    Either workbook layout is accepted: a column a layout lacks reads as null.
    """
    def pick(df: DataFrame, *names: str) -> Column:
        for n in names:
            if n in df.columns:
                return F.col(n).cast("string")
        return F.lit(None).cast("string")

    def shape(df: DataFrame, cid: tuple[str, ...], author: tuple[str, ...], date: tuple[str, ...]) -> DataFrame:
        return df.select(
            pick(df, "platform").alias("platform"), pick(df, "page").alias("page"),
            pick(df, "post_id").alias("post_id"), pick(df, *cid).alias("comment_id"),
            pick(df, "comment_text").alias("comment_text"), pick(df, *author).alias("author"),
            pick(df, *date).alias("comment_date"), pick(df, "comment_likes").alias("comment_likes"),
            pick(df, "scraped_at").alias("scraped_at"),
            F.col("batch_id").cast("bigint").alias("batch_id"), F.col("feed_pos").cast("int").alias("feed_pos"))

    fb = shape(fb_comments, ("comment_id_treated", "comment_id"), ("comment_author",), ("comment_date",))
    ig = shape(ig_comments, ("comment_id",), ("author_username",), ("comment_posted_at",))
    return fb.unionByName(ig)
