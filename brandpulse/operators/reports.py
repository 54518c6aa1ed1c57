"""Reports over the star schema.

Comment rows are always aggregated per post (partial, map-side) before they meet
the fact, so the viral post that holds a large share of all comments becomes a
single pre-combined row and never skews a join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Intent labels counted by the campaign report, as (output column, label).
CAMPAIGN_INTENT_COUNTS = (
    ("sales_inquiries", "Sales Inquiry"),
    ("restock_requests", "Restock Request"),
    ("complaints", "Customer Complaint"),
    ("positive", "Positive Engagement"),
)


def avg_per_post(total: Column, posts: Column) -> Column:
    """``total / posts`` rounded once to int, halves away from zero; null
    measures still count as posts."""
    size = F.call_function("div", F.abs(total) * 2 + posts, posts * 2)
    return F.when(total < 0, -size).otherwise(size).try_cast("int")


def brand_totals(fact: DataFrame, brands: DataFrame) -> DataFrame:
    """Posts, likes, shares and platform comment counts of each brand.

    Aggregates the fact per brand_id first, so only one row per brand meets
    the brand dimension.
    """
    per_brand = fact.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.sum("likes").alias("total_likes"),
        F.sum("shares").alias("total_shares"),
        F.sum("comments_count").alias("total_comments"))
    out = per_brand.join(brands, "brand_id").groupBy("brand_name").agg(
        F.sum("total_posts").cast("bigint").alias("total_posts"),
        F.sum("total_likes").cast("bigint").alias("total_likes"),
        F.sum("total_shares").cast("bigint").alias("total_shares"),
        F.sum("total_comments").cast("bigint").alias("total_comments"))
    return out.withColumn("avg_likes_per_post", avg_per_post(F.col("total_likes"), F.col("total_posts")))


def top_brands(fact: DataFrame, brands: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` brands by total likes (nulls last, ties by name), as a TakeOrderedAndProject."""
    return brand_totals(fact, brands).orderBy(F.col("total_likes").desc_nulls_last(), F.col("brand_name").asc()).limit(k)


def comment_counts_per_post(comments: DataFrame,
                            intents: tuple[tuple[str, str], ...] = CAMPAIGN_INTENT_COUNTS) -> DataFrame:
    """Per non-null post_id: comment rows and rows per counted intent."""
    aggs = [F.count(F.lit(1)).alias("comment_rows")]
    aggs += [F.count_if(F.col("customer_intent") == label).alias(name) for name, label in intents]
    return comments.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(*aggs)


def campaign_performance(fact: DataFrame, campaigns: DataFrame, comments: DataFrame,
                         fan_out: bool = True,
                         intents: tuple[tuple[str, str], ...] = CAMPAIGN_INTENT_COUNTS) -> DataFrame:
    """Per campaign: posts, likes, comments and intent counts.

    ``fan_out=True`` reproduces summing post measures after the one-to-many
    comment join: each fact row counts once per matching comment and once when
    none match, computed as ``likes * greatest(comment_rows, 1)`` over per-post
    counts. ``fan_out=False`` counts each fact row once.
    """
    per_post = comment_counts_per_post(comments, intents)
    joined = fact.join(per_post, "post_id", "left")
    weight = F.greatest(F.coalesce(F.col("comment_rows"), F.lit(0)), F.lit(1)) if fan_out else F.lit(1)
    aggs = [
        F.count_distinct("post_id").alias("total_posts"),
        F.sum(F.col("likes") * weight).cast("bigint").alias("total_likes"),
        F.sum(F.col("comments_count") * weight).cast("bigint").alias("total_comments"),
    ]
    aggs += [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name, _ in intents]
    per_campaign = joined.groupBy("campaign_id").agg(*aggs)
    out = per_campaign.join(F.broadcast(campaigns), "campaign_id").select(
        "campaign_category", "total_posts", "total_likes", "total_comments",
        *[name for name, _ in intents])
    return out.orderBy(F.col("total_likes").desc_nulls_last(), F.col("campaign_category"))


def monthly_brand_totals(fact: DataFrame, brands: DataFrame, dates: DataFrame) -> DataFrame:
    """Per brand and calendar month: posts, likes and platform comment counts.

    The calendar is bounded by its parameters, so it is broadcast and the join
    to it runs map-side; the fact is then combined per brand and month.
    """
    cal = F.broadcast(dates.select("date_key", "year", "month_num", "month_name"))
    per_month = (fact.join(cal, "date_key", "inner")
                 .groupBy("brand_id", "year", "month_num", "month_name")
                 .agg(F.count(F.lit(1)).alias("posts_count"),
                      F.sum("likes").cast("bigint").alias("monthly_likes"),
                      F.sum("comments_count").cast("bigint").alias("monthly_comments")))
    return per_month.join(brands, "brand_id").select(
        "brand_name", "year", "month_num", "month_name", "posts_count", "monthly_likes", "monthly_comments")


def rolling_avg(value: str, partition: list[str], order: list[str] | Column, frame: str = "rows",
                n: int = 3) -> Column:
    """Average of ``value`` over the current and ``n - 1`` preceding rows (or
    calendar months when ``frame="months"``), truncated toward zero."""
    if frame == "rows":
        w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-(n - 1), 0)
    else:
        w = Window.partitionBy(*partition).orderBy(order).rangeBetween(-(n - 1), 0)
    total, cnt = F.sum(value).over(w), F.count(value).over(w)
    # Decimal division, then a cast that truncates toward zero.
    return F.when(cnt > 0, (total.cast("decimal(38,0)") / cnt.cast("decimal(20,0)")).cast("bigint"))


def monthly_trend(fact: DataFrame, brands: DataFrame, dates: DataFrame, frame: str = "rows") -> DataFrame:
    """Monthly posts, likes and comments per brand with a 3-month rolling average
    of likes: over rows (months without posts skipped) or calendar months."""
    per_month = monthly_brand_totals(fact, brands, dates)
    if frame == "rows":
        avg = rolling_avg("monthly_likes", ["brand_name"], ["year", "month_num"], "rows")
    else:
        avg = rolling_avg("monthly_likes", ["brand_name"], F.col("year") * 12 + F.col("month_num"), "months")
    return (per_month.withColumn("rolling_3month_avg_likes", avg)
            .orderBy("brand_name", "year", "month_num"))


def platform_monthly_engagement(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly posts, likes, shares and comment counts per platform."""
    cal = F.broadcast(dates.select("date_key", "year", "month_num"))
    out = (fact.join(cal, "date_key", "inner")
           .groupBy("platform", "year", "month_num")
           .agg(F.count(F.lit(1)).alias("posts"),
                F.sum("likes").cast("bigint").alias("likes"),
                F.sum("shares").cast("bigint").alias("shares"),
                F.sum("comments_count").cast("bigint").alias("comments")))
    out = out.withColumn("avg_likes", F.col("likes").cast("double") / F.col("posts"))
    return out.orderBy("platform", "year", "month_num")


def comments_per_post(fact: DataFrame, comments: DataFrame) -> DataFrame:
    """Fact rows and comment rows per fact post_id, comments combined first."""
    per_fact = fact.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("fact_rows"))
    per_comment = comments.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comment_rows"))
    return (per_fact.join(per_comment, "post_id", "left")
            .select("post_id", "fact_rows", F.coalesce("comment_rows", F.lit(0)).cast("bigint").alias("comment_rows")))


def brand_intent_mix(fact: DataFrame, brands: DataFrame, comments: DataFrame) -> DataFrame:
    """Each brand's comments split by intent, with shares of the brand's total."""
    per_post_intent = (comments.where(F.col("post_id").isNotNull())
                       .groupBy("post_id", "customer_intent").agg(F.count(F.lit(1)).alias("n")))
    post_brand = fact.where(F.col("post_id").isNotNull()).select("post_id", "brand_id").distinct()
    per_brand = (per_post_intent.join(post_brand, "post_id")
                 .groupBy("brand_id", "customer_intent").agg(F.sum("n").cast("bigint").alias("comments")))
    out = per_brand.join(brands, "brand_id").select("brand_name", "customer_intent", "comments")
    # One row per (brand, intent): each window group holds a brand's intent labels only.
    total = F.sum("comments").over(Window.partitionBy("brand_name"))
    return out.withColumn("share", F.col("comments").cast("double") / total)


def commenter_activity(fact: DataFrame, comments: DataFrame) -> DataFrame:
    """Per commenter: comments, posts and brands reached, complaint and sales
    counts and the active date-key range. Unknown authors are left out."""
    c = comments.where(F.col("author_username").isNotNull() & (F.col("author_username") != "unknown"))
    base = c.groupBy("author_username").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("post_id").alias("posts"),
        F.count_if(F.col("customer_intent") == "Customer Complaint").alias("complaints"),
        F.count_if(F.col("customer_intent") == "Sales Inquiry").alias("sales_inquiries"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"))
    author_posts = c.where(F.col("post_id").isNotNull()).select("author_username", "post_id").distinct()
    post_brand = fact.where(F.col("post_id").isNotNull()).select("post_id", "brand_id").distinct()
    brands = (author_posts.join(post_brand, "post_id").select("author_username", "brand_id").distinct()
              .groupBy("author_username").agg(F.count(F.lit(1)).alias("brands")))
    return (base.join(brands, "author_username", "left")
            .select("author_username", "comments", "posts",
                    F.coalesce("brands", F.lit(0)).cast("bigint").alias("brands"),
                    "complaints", "sales_inquiries", "first_date_key", "last_date_key"))
