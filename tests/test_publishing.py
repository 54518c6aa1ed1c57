"""Publishing a star that keeps its keys, the whole run from landed items, and reloading
comments of posts without an id."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from brandpulse.operators import quality
from brandpulse.plans import builds, loading, publishing
from brandpulse.plans.common import Staged, staged_tables
from brandpulse.session import new_run_dir
from brandpulse.sources.store import Store
from brandpulse.sources.tables import read_table

POST = ["page", "post_id", "posted_at", "likes", "scraped_at", "batch_id", "feed_pos"]
COMMENT = ["post_id", "comment_id_treated", "comment_text", "comment_date", "scraped_at", "batch_id", "feed_pos"]
DAY, EARLY, LATE = "2026-05-01T00:00:00Z", "2026-06-01T00:00:00+00:00", "2026-06-01 08:00:00"


def like(table, columns, rows):
    """Made-up rows in a staged table's layout, null in all other columns."""
    types = dict(table.dtypes)
    made = table.sparkSession.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in columns))
    return table.limit(0).unionByName(made, allowMissingColumns=True).fillna({"platform": "Facebook"})


def test_rows_that_break_a_constraint_are_set_aside(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    real = staged_tables(spark, base)
    # The local load time is 03:00 UTC, which is later than the early one.
    posts = [("A", "1", DAY, 5, EARLY, 1, 0), ("A", "1", DAY, 9, LATE, 1, 0), ("A", "1", DAY, 7, LATE, 1, 1),
             ("A", "", DAY, 1, EARLY, 1, 2), (None, "2", DAY, 1, EARLY, 1, 3), ("A", "3", "2025-12-31T00:00:00Z", 1, EARLY, 1, 4),
             ("A", "4", "", 1, EARLY, 1, 5), ("B", "5", DAY, None, EARLY, 1, 6)]
    comments = [("1.0", "c1", "hi", DAY, EARLY, 1, 0), ("1", "c1", "hi again", DAY, EARLY, 2, 0), ("3", "c2", "hi", DAY, EARLY, 1, 0),
                ("1", "", "hi", DAY, EARLY, 1, 0), ("5", "x" * 101, "hi", DAY, EARLY, 1, 0), ("5", "x" * 100, "hi", DAY, EARLY, 1, 0),
                ("5", "c3", "", DAY, EARLY, 1, 0), ("", "c4", "hi", DAY, EARLY, 1, 0)]
    staged = Staged(like(real.fb_posts, POST, posts), like(real.fb_comments, COMMENT, comments),
                    real.ig_posts.limit(0), real.ig_comments.limit(0))
    store = Store(spark, base, new_run_dir(spark, "test"))
    counts = {r.table_name: tuple(r)[1:] for r in publishing.publish_warehouse(store, staged).collect()}
    assert counts["fact_posts"] == (8, 4, 2, 2) and counts["dim_comments"] == (7, 4, 1, 2)
    assert counts["dim_brand"] == (2, 0, 0, 2)
    assert {r.post_id: r.likes for r in store.built("warehouse", "fact_posts").collect()} == {1: 9, 5: None}
    broken = spark.read.parquet(f"{store.root}/quarantine/*/batch_id=*").groupBy("constraint").count().collect()
    assert {r.constraint: r["count"] for r in broken} == {
        "fact_posts.post_id": 1, "fact_posts.brand_id": 1, "fact_posts.date_key": 2, "dim_comments.post_id": 2, "dim_comments.comment_id": 2}


@pytest.mark.parametrize("tables", ["odd"])
def test_the_published_star_passes_every_check(spark, data_dir, tables):
    base = f"{data_dir}/{tables}"
    store = Store(spark, base, new_run_dir(spark, "test"))
    counts = publishing.publish_warehouse(store, staged_tables(spark, base))
    assert counts.where("input_rows <> set_aside + duplicates + row_count").isEmpty()
    assert quality.warehouse_checks(builds.published_star(store)).where("violations > 0").isEmpty()


def test_a_second_run_from_landed_items_adds_nothing(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    store = Store(spark, base, new_run_dir(spark, "test"))
    first = {r.brand_name: r for r in publishing.load_and_report(store).collect()}
    second = {r.brand_name: r for r in publishing.load_and_report(store.refresh()).collect()}
    assert sum(r.new_posts for r in first.values()) > 0 and first.keys() == second.keys()
    for brand, row in second.items():
        assert (row.new_posts, row.new_comments) == (0, 0) and tuple(row)[3:] == tuple(first[brand])[3:]
    assert sum(r.total_posts for r in first.values()) == sum(store.staged(t).count() for t in ("staged_fb_posts", "staged_ig_posts"))


def test_comments_of_a_post_without_id_are_replaced_by_what_its_url_showed(spark, data_dir):
    base, folder = f"{data_dir}/sf0.001", new_run_dir(spark, "made")
    fetches = [(1, 0, "A", "u", json.dumps({"id": "a", "text": "old"})), (1, 1, "A", "u", json.dumps({"id": "b", "text": "old"})),
               (2, 0, "A", "u", json.dumps({"id": "a", "text": "new"})), (3, 0, "A", "v", json.dumps({"id": "c", "text": "one"}))]
    items = spark.createDataFrame(fetches, "fetch_id long, feed_pos int, page string, post_url string, item string").withColumn(
        "fetched_at", F.timestamp_seconds(F.col("fetch_id")))
    posts = like(read_table(spark, base, "staged_fb_posts"), ["page", "post_url", "post_id", "scraped_at", "batch_id", "feed_pos"],
                 [("A", "u", None, EARLY, 1, 0), ("A", "v", "7", EARLY, 1, 1)])
    stored = like(read_table(spark, base, "staged_fb_comments"), COMMENT,
                  [("", key, "old", DAY, EARLY, 1, i) for i, key in enumerate(["a", "b", "z", ""])] + [("7", "a", "old", DAY, EARLY, 1, 9)])
    for name, table in (("fb_comment_items", items), ("staged_fb_posts", posts), ("staged_fb_comments", stored)):
        table.write.parquet(f"{folder}/{name}.parquet")
    for name in ("staged_ig_posts", "staged_ig_comments"):
        read_table(spark, base, name).write.parquet(f"{folder}/{name}.parquet")
    rows = loading.reload_post_comments(spark, folder).select("post_id", "comment_id_treated", "comment_text").collect()
    assert sorted(map(tuple, rows)) == [("", "", "old"), ("", "a", "new"), ("", "z", "old"), ("7", "a", "old")]
