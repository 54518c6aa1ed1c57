"""The page registry and the calendar generator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def brand_page_registry(brand_pages: DataFrame) -> DataFrame:
    """Tracked feeds, one row per (platform, page): the URL with a final '/',
    the number of platforms tracking the same page name, the earliest added_at."""
    per_feed = (brand_pages.groupBy("platform", "page")
                .agg(F.min("url").alias("url"), F.min("added_at").alias("added_at")))
    url = F.when(F.col("url").endswith("/"), F.col("url")).otherwise(F.concat("url", F.lit("/")))
    # A page name is tracked on at most two platforms, so each window group is tiny.
    by_page = Window.partitionBy("page")
    return per_feed.select(
        "platform", "page", url.alias("url"),
        F.size(F.collect_set("platform").over(by_page)).cast("int").alias("platforms_of_brand"),
        "added_at")


def page_registry(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    """An inline registry from literal (platform, page, url) rows."""
    return spark.createDataFrame(rows, "platform string, page string, url string")


def generate_dates(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, as ``full_date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))),
                             F.expr("interval 1 day"))).alias("full_date"))
