"""Landed items: what counts as one JSON object, and values of unexpected types."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from brandpulse.operators import flatten as fl
from brandpulse.session import new_run_dir
from brandpulse.sources.raw_items import IG_POST_SCHEMA, KINDS, land_items, with_parsed


def landed(spark, *items):
    rows = [(1, i, "Brand", item) for i, item in enumerate(items)]
    return (spark.createDataFrame(rows, "fetch_id long, feed_pos int, page string, item string")
            .withColumn("fetched_at", F.lit("2026-05-01 00:00:00").cast("timestamp")))


@pytest.mark.parametrize("item, parses", [
    ('{"id":"1"}', True), (' \n{"id":"1"}\n', True), ("{}", True),
    ('{"id":"1"}{"id":"2"}', False), ('{"id":"1"} x {}', False), ('{"id":"1"},{"id":"2"}', False),
    ('{"id":"1"}]', False), ('{"id":"1"', False), ('[{"id":"1"}]', False), ('"a"', False), ("{'id':'1'}", False), ('{"id":NaN}', False), ('{"id":-Infinity}', False), ("", False), (None, False)])
def test_one_complete_object(spark, item, parses):
    assert with_parsed(landed(spark, item), IG_POST_SCHEMA).first().parsed is parses


def test_unexpected_types_do_not_fail_the_post(spark):
    item = {"id": 7, "caption": "ok", "hashtags": "a", "mentions": ["x", 3], "images": {"u": 1},
            "likesCount": {"n": 1}, "commentsCount": "12", "latestComments": "none"}
    items = with_parsed(landed(spark, json.dumps(item)), IG_POST_SCHEMA).where("parsed")
    row = fl.flatten_ig_posts(items).first()
    assert (row.post_id, row.caption, row.hashtags, row.mentions) == ("7", "ok", "", "x, 3")
    assert (row.image_count, row.first_image_url, row.likes, row.comments_count) == (0, "", 0, 12)
    assert fl.explode_ig_comments(items).count() == 0


def test_comment_with_an_owner_that_is_text(spark):
    comments = [{"id": "c1", "owner": "x", "ownerUsername": "flat", "likesCount": 2},
                {"text": "hi", "owner": {"username": "nested", "is_verified": True}}]
    items = with_parsed(landed(spark, json.dumps({"id": "p", "latestComments": comments})), IG_POST_SCHEMA)
    rows = fl.explode_ig_comments(items).orderBy("comment_pos").collect()
    assert [(r.comment_id, r.author_username, r.is_verified, r.comment_likes) for r in rows] == [
        ("c1", "flat", False, 2), ("p_comment_1", "nested", True, 0)]


def test_landing_keeps_no_parsed_table_in_memory(spark, monkeypatch):
    """The rows are made up; two of them are not complete objects."""
    base, out = new_run_dir(spark, "made"), new_run_dir(spark, "made")
    for table, _ in KINDS.values():
        landed(spark, '{"id":"1"}', '{"id":', '{"id":"2"}', None).write.parquet(f"{base}/{table}.parquet")

    def cache(rows):
        raise AssertionError("parsed items are held in memory")

    monkeypatch.setattr(type(spark.range(1)), "cache", cache)
    paths = land_items(spark, base, out)
    for kind in KINDS:
        assert sorted(r[0] for r in spark.read.parquet(paths[kind]).select("j.id").collect()) == ["1", "2"]
        rejects = spark.read.parquet(paths[f"{kind}_rejects"]).select("feed_pos", "raw_item").collect()
        assert sorted(map(tuple, rejects)) == [(1, '{"id":'), (3, None)]
