"""Star schema builders: brand, campaign and date dimensions, the post fact and
the comment table.

Both small dimensions come from the conformed posts. Their surrogate keys are
numbered over the *distinct* values only (pages tracked, labels of a fixed rule
set), so the single ordered window that numbers them sees a handful of rows,
never the posts themselves.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.operators.conform import conform_comments, conform_posts
from brandpulse.sources.registry import generate_dates

CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def add_surrogate_key(df: DataFrame, name: str, order_by: str, start: int = 1) -> DataFrame:
    """Consecutive int keys in ascending ``order_by`` as the first column.

    Only for small distinct sets: the ordered window has no partition key.
    """
    w = Window.orderBy(F.col(order_by).asc())
    key = (F.row_number().over(w) + (start - 1)).cast("int").alias(name)
    return df.select(key, *df.columns)


def dim_brand(fb_posts: DataFrame, ig_posts: DataFrame) -> DataFrame:
    """Each distinct non-null page over both post tables, numbered from one."""
    pages = (fb_posts.select("page").unionByName(ig_posts.select("page"))
             .where(F.col("page").isNotNull()).distinct()
             .select(F.col("page").alias("brand_name")))
    return add_surrogate_key(pages, "brand_id", "brand_name")


def dim_campaign(conformed_posts: DataFrame) -> DataFrame:
    """The campaign labels that occur, numbered from one in label order."""
    labels = conformed_posts.select("campaign_category").distinct()
    return add_surrogate_key(labels, "campaign_id", "campaign_category")


SEASONS = {"Spring": (3, 4, 5), "Summer": (6, 7, 8), "Autumn": (9, 10, 11)}


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             season_from: str = "date") -> DataFrame:
    """Calendar with key, day, month, month name, quarter, year, weekend flag and season.

    ``season_from="start"`` takes the season from the calendar's first day for
    every row, as the calendar of the first warehouse build did.
    """
    days = generate_dates(spark, start, end)
    d = F.col("full_date")
    season_month = F.month(d) if season_from == "date" else F.month(F.to_date(F.lit(str(start))))
    season = F.when(season_month.isin(*SEASONS["Spring"]), "Spring") \
              .when(season_month.isin(*SEASONS["Summer"]), "Summer") \
              .when(season_month.isin(*SEASONS["Autumn"]), "Autumn").otherwise("Winter")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("int").alias("day_num"),
        F.month(d).cast("int").alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.when(F.weekday(d) >= 5, "true").otherwise("false").alias("is_weekend"),
        season.alias("season"))


def fact_posts(conformed_posts: DataFrame, brands: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Conformed posts with brand and campaign surrogate keys; repeats kept.

    The campaign dimension is bounded by the rule set (at most one row per
    label), so it is broadcast. The brand dimension is left to adaptive
    execution, which broadcasts it when its runtime size is small.
    """
    return (conformed_posts
            .join(brands, conformed_posts["page"] == brands["brand_name"], "inner")
            .join(F.broadcast(campaigns), "campaign_category", "inner")
            .select("post_id", "brand_id", "campaign_id", "date_key", "likes", "shares",
                    "comments_count", "platform"))


def dim_comments(conformed_comments: DataFrame) -> DataFrame:
    """All valid conformed comments of both platforms, without text."""
    return conformed_comments.select("comment_id", "post_id", "date_key", "author_username",
                                     "customer_intent", "comment_likes", "platform")


@dataclass
class Star:
    dim_date: DataFrame
    dim_brand: DataFrame
    dim_campaign: DataFrame
    fact_posts: DataFrame
    dim_comments: DataFrame
    # The fact without campaign_id, for reports that do not use it. The join to the
    # campaign dimension never drops a row (the dimension holds every label that
    # occurs), so leaving it out keeps the same rows and lets column pruning skip
    # the keyword classification of every post.
    fact_by_brand: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_brand": self.dim_brand,
                "dim_campaign": self.dim_campaign, "fact_posts": self.fact_posts,
                "dim_comments": self.dim_comments}


def build_star(spark: SparkSession, fb_posts: DataFrame, ig_posts: DataFrame,
               fb_comments: DataFrame, ig_comments: DataFrame,
               start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Star:
    """The five star tables as lazy DataFrames over the four staged tables."""
    posts = conform_posts(fb_posts, ig_posts)
    brands = dim_brand(fb_posts, ig_posts)
    campaigns = dim_campaign(posts)
    return Star(
        dim_date=dim_date(spark, start, end),
        dim_brand=brands,
        dim_campaign=campaigns,
        fact_posts=fact_posts(posts, brands, campaigns),
        dim_comments=dim_comments(conform_comments(fb_comments, ig_comments)),
        fact_by_brand=posts.join(brands, posts["page"] == brands["brand_name"], "inner").select(
            "post_id", "brand_id", "date_key", "likes", "shares", "comments_count", "platform"),
    )
