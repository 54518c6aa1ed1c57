"""Shared inputs of the jobs: the four staged tables and the star over them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brandpulse.operators.star import Star, build_star
from brandpulse.sources.tables import read_table


@dataclass
class Staged:
    fb_posts: DataFrame
    fb_comments: DataFrame
    ig_posts: DataFrame
    ig_comments: DataFrame


def staged_tables(spark: SparkSession, base_dir: str) -> Staged:
    return Staged(
        fb_posts=read_table(spark, base_dir, "staged_fb_posts"),
        fb_comments=read_table(spark, base_dir, "staged_fb_comments"),
        ig_posts=read_table(spark, base_dir, "staged_ig_posts"),
        ig_comments=read_table(spark, base_dir, "staged_ig_comments"),
    )


def star_of(spark: SparkSession, staged: Staged) -> Star:
    return build_star(spark, staged.fb_posts, staged.ig_posts, staged.fb_comments, staged.ig_comments)


def star_from(spark: SparkSession, base_dir: str) -> Star:
    """The star schema as lazy DataFrames over the staged tables of ``base_dir``."""
    return star_of(spark, staged_tables(spark, base_dir))


def union_all(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
