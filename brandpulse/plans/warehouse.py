"""Jobs over the staged tables and the star schema. Each takes (spark, base_dir),
where base_dir holds the staged tables, and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions import rules
from brandpulse.functions.scalars import clean_likes, date_key, local_ts
from brandpulse.operators import conform, engagement, reports, star
from brandpulse.plans.common import staged_tables, star_from, union_all


# ---- classifiers --------------------------------------------------------------
def classify_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign label of each distinct post text of both platforms."""
    s = staged_tables(spark, base_dir)
    return conform.labelled_texts(conform.post_texts(s.fb_posts, s.ig_posts), rules.CAMPAIGN,
                                  "campaign_category")


def classify_campaign_fb_ext(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrichment's Facebook campaign label of each distinct post text."""
    s = staged_tables(spark, base_dir)
    return conform.labelled_texts(conform.post_texts(s.fb_posts, None), rules.CAMPAIGN_FB_EXT,
                                  "campaign_category")


def classify_campaign_ig_ext(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrichment's Instagram campaign label of each distinct caption text."""
    s = staged_tables(spark, base_dir)
    return conform.labelled_texts(conform.post_texts(None, s.ig_posts), rules.CAMPAIGN_IG_EXT,
                                  "campaign_category")


def classify_intent(spark: SparkSession, base_dir: str) -> DataFrame:
    """The star schema's intent label of each distinct comment text."""
    s = staged_tables(spark, base_dir)
    return conform.labelled_texts(conform.comment_texts(s.fb_comments, s.ig_comments), rules.INTENT,
                                  "customer_intent")


def classify_intent_ext(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrichment's longer intent label of each distinct comment text."""
    s = staged_tables(spark, base_dir)
    return conform.labelled_texts(conform.comment_texts(s.fb_comments, s.ig_comments), rules.INTENT_EXT,
                                  "customer_intent")


def classify_post_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post or reel for each distinct Facebook post URL; other URLs get null."""
    s = staged_tables(spark, base_dir)
    urls = s.fb_posts.select("post_url").distinct()
    return urls.withColumn("post_type", rules.classify_post_type("post_url"))


# ---- cleaning -----------------------------------------------------------------
def clean_like_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct stored comment like value with its cleaned int."""
    s = staged_tables(spark, base_dir)
    values = s.fb_comments.select(F.col("comment_likes").alias("value")).distinct()
    return values.withColumn("likes", clean_likes("value"))


def filter_valid_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept and dropped by the comment filter, per platform."""
    s = staged_tables(spark, base_dir)
    return conform.comment_filter_counts(s.fb_comments, s.ig_comments)


def parse_date_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct stored time text with its date key and wall-clock time."""
    s = staged_tables(spark, base_dir)
    values = union_all([
        s.fb_posts.select(F.col("posted_at").alias("value")),
        s.ig_posts.select(F.col("posted_at").alias("value")),
        s.fb_comments.select(F.col("comment_date").alias("value")),
        s.ig_comments.select(F.col("comment_posted_at").alias("value")),
    ]).where(F.col("value").isNotNull()).distinct()
    return values.select("value", date_key("value").alias("date_key"), local_ts("value").alias("local_ts"))


def read_staged_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both staged comment tabs in one loaders' layout, as text."""
    s = staged_tables(spark, base_dir)
    return conform.staged_comment_layout(s.fb_comments, s.ig_comments)


def conform_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both platforms' staged posts, typed, labelled and date-keyed."""
    s = staged_tables(spark, base_dir)
    return conform.conform_posts(s.fb_posts, s.ig_posts)


def conform_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both platforms' valid staged comments in the comment table's columns."""
    s = staged_tables(spark, base_dir)
    return conform.conform_comments(s.fb_comments, s.ig_comments)


# ---- star tables --------------------------------------------------------------
def dim_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_from(spark, base_dir).dim_brand


def dim_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_from(spark, base_dir).dim_campaign


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_date(spark)


def fact_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_from(spark, base_dir).fact_posts


def dim_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_from(spark, base_dir).dim_comments


# ---- reports ------------------------------------------------------------------
def top_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three brands by total likes."""
    st = star_from(spark, base_dir)
    return reports.top_brands(st.fact_by_brand, st.dim_brand, 3)


def campaign_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign performance with post measures summed after the comment join."""
    st = star_from(spark, base_dir)
    return reports.campaign_performance(st.fact_posts, st.dim_campaign, st.dim_comments, fan_out=True)


def campaign_performance_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign performance with post measures summed once per fact row."""
    st = star_from(spark, base_dir)
    return reports.campaign_performance(st.fact_posts, st.dim_campaign, st.dim_comments, fan_out=False)


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly brand trend with a rolling average over three rows."""
    st = star_from(spark, base_dir)
    return reports.monthly_trend(st.fact_by_brand, st.dim_brand, st.dim_date, "rows")


def monthly_trend_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly brand trend with a rolling average over three calendar months."""
    st = star_from(spark, base_dir)
    return reports.monthly_trend(st.fact_by_brand, st.dim_brand, st.dim_date, "months")


def platform_monthly_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    st = star_from(spark, base_dir)
    return reports.platform_monthly_engagement(st.fact_by_brand, st.dim_date)


def comments_per_post(spark: SparkSession, base_dir: str) -> DataFrame:
    st = star_from(spark, base_dir)
    return reports.comments_per_post(st.fact_by_brand, st.dim_comments)


def brand_intent_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    st = star_from(spark, base_dir)
    return reports.brand_intent_mix(st.fact_by_brand, st.dim_brand, st.dim_comments)


def commenter_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    st = star_from(spark, base_dir)
    return reports.commenter_activity(st.fact_by_brand, st.dim_comments)


def brand_reply_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often brands answer complaints and inquiries, by month."""
    st = star_from(spark, base_dir)
    return engagement.brand_reply_rate(st.fact_by_brand, st.dim_brand, st.dim_comments)


def share_of_voice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each brand's monthly share of all brands' posts, likes and comments."""
    st = star_from(spark, base_dir)
    return engagement.share_of_voice(st.fact_by_brand, st.dim_brand, st.dim_date)


def hashtag_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which hashtags the brands use, and the likes their posts draw."""
    return engagement.hashtag_performance(staged_tables(spark, base_dir).ig_posts)
