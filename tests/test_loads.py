"""Loads and builds: replay adds nothing, the stream equals the batch run and
survives a restart, retries never double, builds publish as one version."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from brandpulse.plans import builds, loading
from brandpulse.session import new_run_dir
from brandpulse.sources import raw_items
from brandpulse.sources.raw_items import with_parsed
from brandpulse.sources.store import Store
from brandpulse.sources.tables import STAGED_TABLES
from brandpulse.streaming.incremental_stream import run_stream, stream_result


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def staged_sizes(store):
    return {t: store.staged(t).count() for t in STAGED_TABLES}


def test_incremental_replay_adds_nothing(spark, base):
    store = Store(spark, base, new_run_dir(spark, "test_replay"))
    first = loading.run_incremental(spark, base, store)
    after_first = staged_sizes(store.refresh())
    state_first = rows(store.state("page_state"))
    second = loading.run_incremental(spark, base, store.refresh())
    assert second > first
    assert staged_sizes(store.refresh()) == after_first
    assert rows(store.state("page_state")) == state_first
    counts = loading.appended_counts(store, second).collect()
    assert all((r.new_posts or 0) == 0 and (r.new_comments or 0) == 0 for r in counts)


def test_retried_batch_overwrites_itself(spark, base):
    store = Store(spark, base, new_run_dir(spark, "test_retry"))
    b = store.next_batch_id(STAGED_TABLES)
    inp = loading.inputs_of(spark, base, store)
    state, known = loading.seeded(inp)
    reg = loading.stt.registry_pages(inp.brand_pages)
    picked = loading.post_rows(inp).join(reg, ["platform", "page"], "left_semi").where("post_key is not null")
    new = loading.rows_for(inp, picked.select("platform", "fetch_id", "feed_pos"))
    loading.write_rows(store, new, b)
    loading.write_rows(store, new, b)
    n = spark.read.parquet(f"{store.root}/staged/staged_fb_posts").where(F.col("batch_id") == b).count()
    assert n == new.fb_posts.count()
    assert store.refresh().staged("staged_fb_posts").count() == inp.fb_posts.count()


def test_stream_matches_batch_and_restarts(spark, base):
    batch = rows(loading.incremental_load(spark, base))
    # Split the landed post items into one file per fetch-time slice so the
    # stream sees several micro-batches.
    landing = tempfile.mkdtemp(prefix="brandpulse-landing-")
    for table in ("fb_post_items", "ig_post_items"):
        df = spark.read.parquet(f"{base}/{table}.parquet")
        edges = df.selectExpr("percentile_approx(unix_micros(fetched_at), array(0.33, 0.66))").first()[0]
        for i, (lo, hi) in enumerate([(None, edges[0]), (edges[0], edges[1]), (edges[1], None)]):
            part = df
            if lo is not None:
                part = part.where(F.expr("unix_micros(fetched_at)") > lo)
            if hi is not None:
                part = part.where(F.expr("unix_micros(fetched_at)") <= hi)
            part.coalesce(1).write.parquet(f"{landing}/{table}_{i}")
    store = Store(spark, base, new_run_dir(spark, "test_stream"))
    run_stream(spark, base, f"{landing}/", store, max_files=1)
    first = rows(stream_result(spark, base, store))
    # A restart over the same checkpoint finds nothing new and changes nothing.
    run_stream(spark, base, f"{landing}/", Store(spark, base, store.root), max_files=1)
    again = rows(stream_result(spark, base, Store(spark, base, store.root)))
    assert first == again
    assert [r[:2] + r[4:] for r in first] == [r[:2] + r[4:] for r in batch]
    assert sum(r[2] for r in first) == sum(r[2] for r in batch)
    assert sum(r[3] for r in first) == sum(r[3] for r in batch)


def test_full_load_twice_loads_nothing(spark, base):
    store = Store(spark, base, new_run_dir(spark, "test_full"))
    b1 = loading.run_full_load(spark, base, store)
    assert loading.stt.pending_pages(spark.read.parquet(f"{base}/brand_pages.parquet"),
                                     store.refresh().state("page_state")).count() == 0
    b2 = loading.run_full_load(spark, base, store.refresh())
    counts = loading.appended_counts(store, b2).collect()
    assert b2 > b1 and all((r.new_posts or 0) == 0 for r in counts)


def test_append_staged_same_batch_replaces(spark, base):
    store = Store(spark, base, new_run_dir(spark, "test_append"))
    loading.append_latest_fb_posts(spark, base, store, 1)
    once = store.refresh().staged("staged_fb_posts").count()
    loading.append_latest_fb_posts(spark, base, store.refresh(), 1)
    assert store.refresh().staged("staged_fb_posts").count() == once


def test_reload_touches_only_chosen_posts(spark, base):
    out = loading.reload_post_comments(spark, base)
    before = spark.read.parquet(f"{base}/staged_fb_comments.parquet")
    fetches = spark.read.parquet(f"{base}/fb_comment_items.parquet").groupBy("post_url").agg(
        F.countDistinct("fetch_id").alias("n"))
    chosen = (spark.read.parquet(f"{base}/staged_fb_posts.parquet").join(fetches.where("n >= 2"), "post_url")
              .select("post_id").distinct())
    untouched_before = before.join(chosen, F.regexp_replace(before.post_id, r"\.0$", "") == chosen.post_id,
                                   "left_anti")
    untouched_after = out.join(chosen, F.regexp_replace(out.post_id, r"\.0$", "") == chosen.post_id, "left_anti")
    assert rows(untouched_before) == rows(untouched_after)


def test_strict_build_raises_before_publishing(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    store = Store(spark, base, new_run_dir(spark, "test_strict"))
    with pytest.raises(builds.ConstraintViolation):
        builds.build_warehouse(store, builds.staged_tables(spark, base), strict=True)
    assert store.refresh().built("warehouse", "fact_posts") is None


def test_backfill_matches_brute_force(spark, base):
    import duckdb
    out = loading.comment_backfill(spark, base)
    q = f"""
    WITH o AS (SELECT *, row_number() OVER (PARTITION BY page ORDER BY batch_id, feed_pos) - 1 AS ord
               FROM '{base}/staged_fb_posts.parquet'),
    p AS (SELECT page FROM '{base}/staged_fb_posts.parquet' GROUP BY page ORDER BY count(*) DESC, page LIMIT 1),
    w AS (SELECT * FROM o WHERE page = (SELECT page FROM p) AND ord >= 33 AND post_url IS NOT NULL AND post_url <> ''),
    c AS (SELECT * FROM '{base}/fb_comment_items.parquet'),
    l AS (SELECT post_url, arg_max(fetch_id, (fetched_at, fetch_id)) AS fid FROM c GROUP BY post_url)
    SELECT w.post_id, count(*) FROM w JOIN l USING (post_url) JOIN c ON c.post_url = w.post_url AND c.fetch_id = l.fid
    WHERE CASE WHEN json_valid(c.item) THEN json_type(c.item) = 'OBJECT' ELSE false END
    GROUP BY w.post_id"""
    want = {pid: n for pid, n in duckdb.sql(q).fetchall()}
    got = {r.post_id: r["count"] for r in out.groupBy("post_id").count().collect()}
    assert got == want


def test_append_creates_missing_table(spark, base):
    landing = tempfile.mkdtemp(prefix="brandpulse-nostaged-")
    for t in ("fb_post_items", "brand_pages"):
        spark.read.parquet(f"{base}/{t}.parquet").write.parquet(f"{landing}/{t}.parquet")
    store = Store(spark, landing, new_run_dir(spark, "test_create"))
    assert loading.append_latest_fb_posts(spark, landing, store, 7)
    table = store.refresh().staged("staged_fb_posts")
    assert table.count() > 0 and {r.batch_id for r in table.select("batch_id").distinct().collect()} == {7}
    assert "batch_id" in table.columns


def test_only_chosen_items_are_parsed(spark, monkeypatch):
    """The landed rows are made up: 20 posts of one fetch, each with a comment fetch of three."""
    base, counts = new_run_dir(spark, "made"), []
    posts = spark.range(20).selectExpr(
        "1L fetch_id", "int(id) feed_pos", "'A' page", "timestamp_seconds(1) fetched_at",
        "to_json(struct(string(id) postId, concat('u', id) url)) item")
    comments = spark.range(60).selectExpr(
        "100 + id div 3 fetch_id", "int(id % 3) feed_pos", "'A' page", "timestamp_seconds(2) fetched_at",
        "concat('u', id div 3) post_url", "to_json(struct(string(id) id, 'text' text)) item")
    for name, table in (("fb_post_items", posts), ("ig_post_items", posts), ("fb_comment_items", comments)):
        table.write.parquet(f"{base}/{name}.parquet")

    def counted(items, schema):
        counts.append(items.count())
        return with_parsed(items, schema)

    monkeypatch.setattr(raw_items, "with_parsed", counted)
    chosen = spark.createDataFrame([("Facebook", 1, 4), ("Instagram", 1, 5)], "platform string, fetch_id long, feed_pos int")
    new = loading.rows_for(loading.inputs_of(spark, base), chosen, comment_cap=2)
    assert [r.post_id for r in new.fb_posts.collect()] == ["4"] and new.ig_posts.count() == 1
    assert sorted((r.post_id, r.comment_id) for r in new.fb_comments.collect()) == [("4", "12"), ("4", "13")]
    assert counts == [1, 1, 2]
