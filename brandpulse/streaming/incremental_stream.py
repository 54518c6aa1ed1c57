"""The incremental load driven as a Structured Streaming query.

Landed post items are read as a file stream. Each micro-batch is one
incremental run (``plans.loading.run_incremental``) over the batch's fetches,
against the state the previous batch published; the state lives in the
warehouse folder's tables, not in stream memory.

Fetches have to be applied in the order in which they were made, while files land in any order:
a fetch can be spread over several files, or arrive after later ones of its page. The store therefore keeps
what each batch landed. When rows arrive that belong before or into a batch already published, that
batch and those after it are taken back and applied again together with the new rows, in order. They are
cut at the first new fetch, so the next late rows reach back only as far as they are late. All of it
becomes visible with one append to the log.

Exactly-once rows: a micro-batch takes the store's next free ``batch_id`` and notes
its epoch in the log when it is published. If the query stops before that, nothing of
the batch is visible, and the restarted query applies the epoch again. If it stops after
publication but before the stream committed the epoch, the replay finds the epoch in the log
and skips it. Other jobs may write to the store between two runs of the stream. Where they changed
the loader's state, rows that are late by more than that are applied as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.plans import loading
from brandpulse.plans.common import union_all
from brandpulse.sources.store import REPLACES, LogEntry, Store
from brandpulse.sources.tables import read_table

ITEM_SCHEMA = ("fetch_id bigint, feed_pos int, platform string, page string, "
               "fetched_at timestamp, item string")
#: Marks of the stream's batches in the log: an epoch that a batch holds.
EPOCH = "stream:"


def item_stream(spark: SparkSession, landing_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``table`` in ``landing_dir``: a folder of Parquet
    files named ``<table>`` (one file, or a folder of them)."""
    reader = spark.readStream.schema(ITEM_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{table}*")


def is_streamed(entry: LogEntry) -> bool:
    return any(t.startswith(EPOCH) for t in entry.tables)


def landed(store: Store, entries: list[LogEntry]) -> DataFrame:
    """The rows that the given batches landed."""
    return union_all([store.spark.read.schema(ITEM_SCHEMA).parquet(f"{store.root}/landed/items/batch_id={e.batch_id}")
                      for e in entries])


def batches_to_repeat(store: Store, rows: DataFrame) -> list[LogEntry]:
    """The stream's batches from the first that holds a fetch which ``rows`` precede or belong to."""
    changes = [e for e in store.log() if e.action != "build"]
    recent: list[LogEntry] = []
    for entry in reversed(changes):
        if not is_streamed(entry):
            break
        recent.insert(0, entry)
    if not recent:
        return []
    first = rows.groupBy("platform", "page").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first"))
    # One row per batch and page. Only batches that reach the earliest new fetch are read.
    applied = (store.spark.read.parquet(*[f"{store.root}/landed/latest/batch_id={e.batch_id}" for e in recent])
               .where(F.col("latest.fetched_at") >= rows.agg(F.min("fetched_at")).first()[0]))
    earliest = applied.join(first, ["platform", "page"]).where("latest >= first").agg(F.min("batch")).first()[0]
    return [] if earliest is None else [e for e in recent if e.batch_id >= earliest]


def apply_rows(store: Store, rows: DataFrame, marks: tuple[str, ...]) -> None:
    """One incremental run over landed rows, noting what they were and how far each page came."""
    batch_id = store.next_batch_id(loading.STAGED_TABLES)
    store.write_batch("landed", "items", rows, batch_id)
    rows = store.spark.read.schema(ITEM_SCHEMA).parquet(f"{store.root}/landed/items/batch_id={batch_id}")
    latest = rows.groupBy("platform", "page").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("latest"))
    store.write_batch("landed", "latest", latest.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
    fb, ig = (rows.where(F.col("platform") == name).drop("platform") for name in ("Facebook", "Instagram"))
    loading.run_incremental(store.spark, store.base_dir, store, batch_id, fb_rows=fb, ig_rows=ig, marks=marks)


def apply_epoch(spark: SparkSession, base_dir: str, root: str, batch: DataFrame, epoch_id: int) -> None:
    """Apply a micro-batch, unless the log has it, as if all its rows had come in order."""
    mark, published = f"{EPOCH}{int(epoch_id)}", Store(spark, base_dir, root)
    if any(mark in e.tables for e in published.log()) or batch.isEmpty():
        return
    repeated = batches_to_repeat(published, batch)
    store = Store(spark, base_dir, root, hold=True, without=frozenset(e.batch_id for e in repeated))
    if not repeated:
        apply_rows(store, batch, (mark,))
    else:
        epochs = [t for e in repeated for t in e.tables if t.startswith(EPOCH)]
        marks = (mark, *epochs, *[f"{REPLACES}{e.batch_id}" for e in repeated])
        rows = landed(store, repeated).unionByName(batch.select(*landed(store, repeated).columns))
        since = batch.agg(F.min("fetched_at")).first()[0]
        before = rows.where(F.col("fetched_at") < since)
        if not before.isEmpty():
            apply_rows(store, before, tuple(epochs))
        apply_rows(store, rows.where(F.col("fetched_at") >= since), marks)
    store.release()


def start(spark: SparkSession, base_dir: str, landing_dir: str, store: Store,
          max_files: int | None = None):
    """Start the stream; returns the StreamingQuery (trigger availableNow)."""
    fb = item_stream(spark, landing_dir, "fb_post_items", max_files).withColumn("platform", F.lit("Facebook"))
    ig = item_stream(spark, landing_dir, "ig_post_items", max_files).withColumn("platform", F.lit("Instagram"))
    return (fb.unionByName(ig).writeStream
            .foreachBatch(lambda batch, epoch_id: apply_epoch(spark, base_dir, store.root, batch, epoch_id))
            .option("checkpointLocation", f"{store.root}/_stream")
            .trigger(availableNow=True)
            .start())


def run_stream(spark: SparkSession, base_dir: str, landing_dir: str, store: Store,
               max_files: int | None = None) -> None:
    """Process every landed item available now, then stop."""
    q = start(spark, base_dir, landing_dir, store, max_files)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def stream_result(spark: SparkSession, base_dir: str, store: Store) -> DataFrame:
    """The incremental-load result over every batch the stream published."""
    batches = [e.batch_id for e in store.refresh().log() if is_streamed(e)]
    return loading.load_result(store, batches, read_table(spark, base_dir, "brand_pages"))
