"""A warehouse folder layered over read-only base tables.

Staged tables and loader state live in two places: the base tables a folder was
given (never written), and the warehouse folder, which holds appended batches,
replaced tables and state versions. A run writes its rows first, under its own
``batch_id`` partition, then its state version, and publishes everything by
appending one row to the log. Readers only see published batches, so an
interrupted run leaves no trace and a retry with the same ``batch_id``
overwrites its own partition instead of doubling it. A batch can take the place
of earlier ones: its log row names them, and readers no longer see them.

Layout under ``root``::

    staged/<table>/batch_id=N/       appended rows
    replaced/<table>/batch_id=N/     a table rewritten as a whole at batch N
    revised/<table>/batch_id=N/      earlier batches of a table with some rows changed at batch N
    state/<name>/batch_id=N/         page_state or seen_keys as of batch N
    warehouse/<table>/batch_id=N/    star tables built at batch N
    enriched/<table>/batch_id=N/     enriched tables built at batch N
    _log/                            one row per published batch
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from brandpulse.sources.tables import read_table

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("action", T.StringType()),          # append | replace | revise | reset | build
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("published_at", T.TimestampType()),
])


@dataclass
class LogEntry:
    batch_id: int
    action: str
    tables: tuple[str, ...]


#: Marks in a log row's tables: a batch that this one takes the place of.
REPLACES = "replaces:"


class Store:
    """Staged tables, state and warehouse tables of one warehouse folder.

    With ``hold``, published batches are visible to this object alone until ``release``
    makes them all visible at once. ``without`` names batches to read as if replaced."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str, hold: bool = False,
                 without: frozenset[int] = frozenset()):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.root = root.rstrip("/")
        self.without = without
        self._held: list[LogEntry] | None = [] if hold else None
        self._log: list[LogEntry] | None = None

    # ---- log -------------------------------------------------------------
    def log(self) -> list[LogEntry]:
        """Published entries in batch order. The log has one row per run, so it
        stays small and is read on the driver."""
        if self._log is None:
            entries = self._read_log() + (self._held or [])
            gone = {int(t.removeprefix(REPLACES)) for e in entries for t in e.tables if t.startswith(REPLACES)}
            self._log = sorted((e for e in entries if e.batch_id not in gone | self.without), key=lambda e: e.batch_id)
        return self._log

    def refresh(self) -> "Store":
        """Forget the cached log, e.g. after another writer published."""
        self._log = None
        return self

    def _read_log(self) -> list[LogEntry]:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log").collect()
        except AnalysisException:
            return []
        return [LogEntry(r.batch_id, r.action, tuple(r.tables or ())) for r in rows]

    def publish(self, batch_id: int, action: str, tables: list[str]) -> None:
        """Make a batch visible: one small append to the log, written last."""
        entry = LogEntry(int(batch_id), action, tuple(tables))
        if self._held is None:
            self._write_log([entry])
        else:
            self._held.append(entry)
        self._log = None

    def release(self) -> None:
        """Make all held batches visible with one append to the log."""
        if self._held:
            self._write_log(self._held)
            self._held = []
        self._log = None

    def _write_log(self, entries: list[LogEntry]) -> None:
        rows = self.spark.createDataFrame(
            [(e.batch_id, e.action, list(e.tables)) for e in entries],
            "batch_id long, action string, tables array<string>",
        ).withColumn("published_at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    # ---- batch ids ---------------------------------------------------------
    def next_batch_id(self, staged_names: tuple[str, ...] = ()) -> int:
        """One more than every batch id in the base staged tables and the log."""
        best = max([0, *self.without, *(e.batch_id for e in self.log())])
        if staged_names:
            parts = [read_table(self.spark, self.base_dir, n).select("batch_id") for n in staged_names]
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            m = union.agg(F.max("batch_id")).first()[0]
            if m is not None:
                best = max(best, int(m))
        return best + 1

    # ---- writing -----------------------------------------------------------
    def write_batch(self, area: str, table: str, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as partition ``batch_id`` of ``area/table``. The partition's own folder is
        written, so a retry replaces it even where it now has no rows, and an empty
        batch leaves a file that says which columns it has."""
        df.drop("batch_id").write.mode("overwrite").parquet(f"{self.root}/{area}/{table}/batch_id={int(batch_id)}")

    def _read_batch(self, area: str, table: str, batch_id: int, columns: list[str]) -> DataFrame:
        df = self.spark.read.parquet(f"{self.root}/{area}/{table}/batch_id={int(batch_id)}")
        if "row_batch_id" in df.columns:
            df = df.withColumnRenamed("row_batch_id", "batch_id")
        else:
            df = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        return df.select(*columns)

    # ---- reading -----------------------------------------------------------
    def _base(self, table: str) -> DataFrame | None:
        try:
            return read_table(self.spark, self.base_dir, table)
        except AnalysisException:
            return None

    def staged(self, table: str) -> DataFrame:
        """The published content of one staged table. A table missing from the
        base folder is the appended batches alone (created by its first append)."""
        entries = [e for e in self.log() if table in e.tables or f"revised:{table}" in e.tables]
        base = self._base(table)
        if base is None:
            appended = [e.batch_id for e in entries if e.action in ("append", "revise")]
            if not appended:
                raise FileNotFoundError(f"staged table {table} has neither a base table nor appended batches")
            df = (self.spark.read.parquet(f"{self.root}/staged/{table}").where(F.col("batch_id").isin(appended))
                  .withColumn("batch_id", F.col("batch_id").cast("bigint")))
            last = ["batch_id", *[c for c in df.columns if c == "feed_pos"]]
            return df.select(*[c for c in df.columns if c not in last], *last)
        columns = base.columns
        start = None
        out = base
        for e in entries:
            if e.action == "reset":
                start, out = e.batch_id, base.limit(0)
            elif e.action == "replace":
                start, out = e.batch_id, self._read_batch("replaced", table, e.batch_id, columns)
        appended = [e.batch_id for e in entries
                    if e.action in ("append", "revise") and table in e.tables and (start is None or e.batch_id > start)]
        if appended:
            df = (self.spark.read.parquet(f"{self.root}/staged/{table}")
                  .where(F.col("batch_id").isin(appended)))
            out = out.unionByName(df.select(*columns))
        for e in entries:
            if e.action == "revise" and f"revised:{table}" in e.tables and (start is None or e.batch_id > start):
                revised = self._read_batch("revised", table, e.batch_id, columns)
                out = out.join(revised.select("batch_id").distinct(), "batch_id", "left_anti").select(*columns).unionByName(revised)
        return out

    def write_revised(self, table: str, rows: DataFrame, batch_id: int) -> bool:
        """Write the batches of ``table`` that have a changed row. ``rows`` is the whole table with the new
        values and ``changed``. False if there is none. Other batches keep their files."""
        touched = rows.where("changed").select("batch_id").distinct()
        if touched.isEmpty():
            return False
        self.write_batch("revised", table, rows.join(touched, "batch_id", "left_semi").drop("changed")
                         .withColumnRenamed("batch_id", "row_batch_id"), batch_id)
        return True

    def state(self, name: str) -> DataFrame:
        """The latest published version of ``page_state`` or ``seen_keys``."""
        base = read_table(self.spark, self.base_dir, name)
        versions = [e.batch_id for e in self.log() if f"state:{name}" in e.tables]
        if not versions:
            return base
        return self._read_batch("state", name, versions[-1], base.columns + ["batch_id"]).drop("batch_id")

    def built(self, area: str, table: str) -> DataFrame | None:
        """The latest published build of a warehouse or enriched table."""
        versions = [e.batch_id for e in self.log() if f"{area}:{table}" in e.tables]
        if not versions:
            return None
        df = self.spark.read.parquet(f"{self.root}/{area}/{table}/batch_id={versions[-1]}")
        return df
