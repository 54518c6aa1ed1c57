"""Reading the landed and staged tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("brand_pages", "fb_post_items", "ig_post_items", "fb_comment_items")
STAGED_TABLES = ("staged_fb_posts", "staged_fb_comments", "staged_ig_posts", "staged_ig_comments")
STATE_TABLES = ("page_state", "seen_keys")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of ``base_dir``. Column pruning and filter pushdown reach the
    Parquet scan through Catalyst, so callers select only what they use."""
    return spark.read.parquet(table_path(base_dir, name))
