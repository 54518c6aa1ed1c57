"""A star schema that keeps its own keys: rows that break a constraint are set aside, and of
repeated rows the latest is taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.scalars import load_instant
from brandpulse.operators.quality import COMMENT_ID_LIMIT


def load_order() -> Column:
    """Puts staged rows in order: later loads last, then greater batches, then smaller positions."""
    return F.struct(load_instant("scraped_at").alias("loaded"), "batch_id", (-F.col("feed_pos")).alias("place")).alias("load_order")


def judge_posts(posts: DataFrame, dates: DataFrame) -> DataFrame:
    """Conformed posts with ``broken``, the column whose constraint the post would break, or null."""
    calendar = dates.select("date_key", F.lit(True).alias("_dated"))
    broken = (F.when(F.col("post_id").isNull(), "fact_posts.post_id").when(F.col("page").isNull(), "fact_posts.brand_id")
              .when(F.col("_dated").isNull(), "fact_posts.date_key"))
    return posts.join(F.broadcast(calendar), "date_key", "left").withColumn("broken", broken).drop("_dated")


def judge_comments(comments: DataFrame, published_posts: DataFrame) -> DataFrame:
    """Conformed comments with ``broken``. A comment falls when its post does: its foreign key then leads nowhere."""
    posts = published_posts.select("post_id", F.lit(True).alias("_posted"))
    comment_id = F.when(F.col("platform") == "Instagram", F.translate("comment_id", "'", "")).otherwise(F.col("comment_id"))
    bad_id = F.col("comment_id").isNull() | (F.col("comment_id") == "") | (F.length("comment_id") > COMMENT_ID_LIMIT)
    broken = F.when(bad_id, "dim_comments.comment_id").when(F.col("_posted").isNull(), "dim_comments.post_id")
    return (comments.withColumn("comment_id", comment_id).join(posts, "post_id", "left")
            .withColumn("broken", broken).drop("_posted"))


def latest_rows(judged: DataFrame, key: str) -> DataFrame:
    """The latest of the rows with each ``key`` that break nothing. Rows loaded at the same place are told apart
    by their values, so that every run takes the same one."""
    columns = [c for c in judged.columns if c not in (key, "broken", "load_order")]
    row = F.struct(*columns)
    return (judged.where("broken is null").groupBy(key)
            .agg(F.max(F.struct("load_order", row.alias("row"))).alias("_last")).select(key, "_last.row.*"))
