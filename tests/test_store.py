"""The warehouse store keeps its promises for empty batches, retries and other writers."""

from __future__ import annotations

from brandpulse.plans import builds, loading
from brandpulse.plans.common import staged_tables
from brandpulse.session import new_run_dir
from brandpulse.sources.store import Store
from brandpulse.streaming.incremental_stream import run_stream


def test_an_empty_batch_can_be_read_and_an_empty_retry_clears_the_first_attempt(spark, data_dir):
    store = Store(spark, f"{data_dir}/sf0.001/none", new_run_dir(spark, "test"))
    rows = spark.createDataFrame([("a", 0)], "page string, feed_pos int")
    store.write_batch("staged", "t", rows, 1)
    store.write_batch("staged", "t", rows.limit(0), 1)
    store.publish(1, "append", ["t"])
    assert store.staged("t").count() == 0
    assert store.staged("t").dtypes == [("page", "string"), ("batch_id", "bigint"), ("feed_pos", "int")]


def test_replays_change_no_state_and_a_build_between_streams_loses_no_post(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    store = Store(spark, base, new_run_dir(spark, "test"))
    builds.build_warehouse(store, staged_tables(spark, base))
    run_stream(spark, base, base, store)
    columns = ["platform", "page", "posts_scraped", "comments_scraped", "last_seen_post_id"]
    state = store.refresh().state("page_state").select(*columns)
    posts = store.staged("staged_fb_posts").count() + store.staged("staged_ig_posts").count()
    batch = Store(spark, base, new_run_dir(spark, "test"))
    loading.run_incremental(spark, base, batch)
    assert posts == batch.staged("staged_fb_posts").count() + batch.staged("staged_ig_posts").count()
    loading.run_incremental(spark, base, store.refresh())
    again = store.refresh().state("page_state").select(*columns)
    assert state.exceptAll(again).isEmpty() and again.exceptAll(state).isEmpty()
