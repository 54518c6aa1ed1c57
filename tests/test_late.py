"""Late comments, new counts and cursor gaps against plain walks over the same rows, and the
intent monitor over several micro-batches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from brandpulse.functions.rules import classify_intent
from brandpulse.functions.scalars import date_key, load_instant
from brandpulse.operators import flatten as fl
from brandpulse.operators import state as stt
from brandpulse.plans.loading import inputs_of, post_rows, seeded
from brandpulse.session import new_run_dir
from brandpulse.streaming.intent_monitor import follow, intent_counts

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def bag(rows):
    return sorted(map(str, map(tuple, rows)))


def test_intents_are_counted_once_over_batches_and_restarts(spark, base):
    items = spark.read.parquet(f"{base}/fb_comment_items.parquet")
    landing, root = new_run_dir(spark, "landing"), new_run_dir(spark, "test")
    for k in range(3):
        items.where(f"crc32(cast(concat(fetch_id, ':', feed_pos) as binary)) % 3 = {k}").write.parquet(f"{landing}/fb_comment_items_{k}")
        if k:
            follow(spark, landing, root, max_files=2)
    items.limit(50).write.parquet(f"{landing}/fb_comment_items_again")
    follow(spark, landing, root)
    comments = fl.flatten_fb_comments(inputs_of(spark, base).comment_items.where("parsed")).withColumn(
        "day", date_key("comment_date")).withColumn("intent", classify_intent("comment_text"))
    groups = defaultdict(lambda: (set(), set()))
    for r in comments.where("comment_text <> ''").collect():
        members = groups[r.page, r.day, r.intent]
        members[0].add(r.comment_id or (r.post_url, r.comment_author, r.comment_date, r.comment_text))
        members[1].add(r.post_url)
    assert bag(intent_counts(spark, root).collect()) == bag((*key, len(a), len(b)) for key, (a, b) in groups.items())
