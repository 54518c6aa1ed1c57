"""The stream gives the batch run's result however its fetches are cut and ordered."""

from __future__ import annotations

import pytest

from brandpulse.plans import loading
from brandpulse.session import new_run_dir
from brandpulse.sources.store import Store
from brandpulse.sources.tables import STAGED_TABLES, read_table
from brandpulse.streaming.incremental_stream import apply_epoch, stream_result


@pytest.fixture(scope="module")
def batch_run(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    store = Store(spark, base, new_run_dir(spark, "test"))
    loading.run_incremental(spark, base, store)
    return base, contents(store)


def contents(store):
    """The staged rows without their batch, and the state, as sorted lists."""
    store.refresh()
    tables = [store.staged(name).drop("batch_id") for name in STAGED_TABLES] + [store.state("page_state"), store.state("seen_keys")]
    return [sorted(map(str, table.select(*sorted(table.columns)).collect())) for table in tables]


def landed_rows(spark, base):
    return read_table(spark, base, "fb_post_items").unionByName(read_table(spark, base, "ig_post_items"))


def test_split_and_late_fetches_end_in_the_batch_result(spark, batch_run):
    base, expected = batch_run
    rows = landed_rows(spark, base)
    middle = rows.selectExpr("timestamp_micros(percentile_approx(unix_micros(fetched_at), 0.5))").first()[0]
    # Every second fetch of the first half is late, and each fetch of the second half is cut in two.
    early, late = (rows.where(rows.fetched_at < middle).where(f"fetch_id % 2 = {k}") for k in (0, 1))
    top, rest = (rows.where(rows.fetched_at >= middle).where(condition) for condition in ("feed_pos < 4", "feed_pos >= 4"))
    store = Store(spark, base, new_run_dir(spark, "test"))
    for epoch, part in enumerate([early.unionByName(top), late, rest]):
        apply_epoch(spark, base, store.root, part, epoch)
    assert contents(store) == expected
    apply_epoch(spark, base, store.root, late, 1)
    assert contents(store) == expected
    assert stream_result(spark, base, store).agg({"new_posts": "sum"}).first()[0] > 0


def test_a_stop_between_rows_and_state_leaves_no_trace(spark, batch_run, monkeypatch):
    base, expected = batch_run
    rows, write = landed_rows(spark, base), Store.write_batch
    store = Store(spark, base, new_run_dir(spark, "test"))

    def stop_at_state(self, area, *arguments):
        if area == "state":
            raise RuntimeError("stopped")
        write(self, area, *arguments)

    monkeypatch.setattr(Store, "write_batch", stop_at_state)
    with pytest.raises(RuntimeError, match="stopped"):
        apply_epoch(spark, base, store.root, rows, 0)
    monkeypatch.setattr(Store, "write_batch", write)
    assert store.refresh().log() == []
    apply_epoch(spark, base, store.root, rows, 0)
    assert contents(store) == expected
