"""Warehouse and enrichment builds, their checks and profiles, and the reset.

A build writes every table of the new version under one batch id, runs the
constraint checks over what it wrote, and publishes the version with one log
append, so readers see either the old tables or the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.operators import dedupe as dd
from brandpulse.operators import enrich as en
from brandpulse.operators import quality as q
from brandpulse.operators import state as stt
from brandpulse.plans import loading
from brandpulse.plans.common import Staged, staged_tables, star_from, star_of, union_all
from brandpulse.session import new_run_dir
from brandpulse.sources.store import Store
from brandpulse.sources.tables import STAGED_TABLES, read_table

STAR_TABLES = ("dim_date", "dim_brand", "dim_campaign", "fact_posts", "dim_comments")


class ConstraintViolation(RuntimeError):
    """Raised by a strict build before publishing when a check fails."""


def _star_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return star_from(spark, base_dir).tables()


def _staged_dict(s: Staged) -> dict[str, DataFrame]:
    return {"staged_fb_posts": s.fb_posts, "staged_fb_comments": s.fb_comments,
            "staged_ig_posts": s.ig_posts, "staged_ig_comments": s.ig_comments}


# ---- checks over the star --------------------------------------------------------
def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_not_null(_star_tables(spark, base_dir))


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_primary_keys(_star_tables(spark, base_dir))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_foreign_keys(_star_tables(spark, base_dir))


def relationship_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.relationship_report(_star_tables(spark, base_dir))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.table_row_counts(_star_tables(spark, base_dir))


def table_previews(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.table_previews(_star_tables(spark, base_dir))


def warehouse_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.warehouse_checks(_star_tables(spark, base_dir))


# ---- staged-table profiling ------------------------------------------------------
def conversion_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.conversion_errors(_staged_dict(staged_tables(spark, base_dir)))


def infer_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = _staged_dict(staged_tables(spark, base_dir))
    return union_all([q.infer_column_types(name, df) for name, df in staged.items()])


def typed_staged_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staged tables with their text columns cast to the inferred types, and
    report each written column's type, filled rows and distinct values."""
    root = new_run_dir(spark, "typed_staged_tables")
    reports = []
    for name, df in _staged_dict(staged_tables(spark, base_dir)).items():
        inferred = {r.column_name: r.inferred_type for r in q.infer_column_types(name, df).collect()}
        q.apply_inferred_types(df, inferred).write.parquet(f"{root}/{name}")
        written = spark.read.parquet(f"{root}/{name}")
        types = F.create_map(*[F.lit(v) for pair in written.dtypes for v in pair])
        reports.append(q.profile_columns(name, written).select(
            "table_name", "column_name", types[F.col("column_name")].alias("column_type"),
            F.col("rows").alias("row_count"), (F.col("rows") - F.col("nulls")).alias("filled"), "distinct_values"))
    return union_all(reports)


def enriched(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    staged = _staged_dict(staged_tables(spark, base_dir))
    return {name: fn(staged[table]) for name, (table, fn) in en.ENRICHERS.items()}


def enrich_fb_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(spark, base_dir)["enrich_fb_posts"]


def enrich_ig_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(spark, base_dir)["enrich_ig_posts"]


def enrich_fb_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(spark, base_dir)["enrich_fb_comments"]


def enrich_ig_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(spark, base_dir)["enrich_ig_comments"]


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return union_all([q.profile_columns(name, df) for name, df in enriched(spark, base_dir).items()])


def dedupe_staged_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    s = staged_tables(spark, base_dir)
    return dd.dedupe_staged_posts(s.fb_posts, s.ig_posts)


def dedupe_staged_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    s = staged_tables(spark, base_dir)
    return dd.dedupe_staged_comments(s.fb_comments, s.ig_comments)


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    s = staged_tables(spark, base_dir)
    return dd.load_summary(s.fb_posts, s.fb_comments, s.ig_posts, s.ig_comments)


# ---- builds -------------------------------------------------------------------------
def build_warehouse(store: Store, staged: Staged, strict: bool = False) -> int:
    """Write the five star tables as one new version, check them, publish.

    In strict mode any violation raises before publishing, so readers keep the
    previous version."""
    batch_id = store.next_batch_id()
    for name, df in star_of(store.spark, staged).tables().items():
        store.write_batch("warehouse", name, df, batch_id)
    publish_checked(store, batch_id, strict)
    return batch_id


def publish_checked(store: Store, batch_id: int, strict: bool) -> None:
    """Check the five star tables written at ``batch_id`` and publish them together."""
    spark = store.spark
    written = {name: spark.read.parquet(f"{store.root}/warehouse/{name}/batch_id={batch_id}")
               for name in STAR_TABLES}
    checks = q.warehouse_checks(written)
    store.write_batch("reports", "warehouse_checks", checks, batch_id)
    if strict:
        bad = (spark.read.parquet(f"{store.root}/reports/warehouse_checks/batch_id={batch_id}")
               .where("violations > 0").collect())
        if bad:
            raise ConstraintViolation("; ".join(f"{r.check} {r.table_name}.{r.column_name}: {r.violations}"
                                                for r in bad))
    store.publish(batch_id, "build", [f"warehouse:{n}" for n in STAR_TABLES])


def published_star(store: Store) -> dict[str, DataFrame]:
    return {n: store.built("warehouse", n) for n in STAR_TABLES}


def warehouse_build(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Build the star from the four staged tables; one row count per table."""
    store = Store(spark, base_dir, new_run_dir(spark, "warehouse_build"))
    build_warehouse(store, staged_tables(spark, base_dir), strict)
    tables = published_star(store)
    return q.table_row_counts(tables, tuple((n, n) for n in STAR_TABLES))


def build_enrichment(store: Store, staged: Staged) -> int:
    """Write the four enriched tables, their column profiles and cast failures."""
    tables = _staged_dict(staged)
    batch_id = store.next_batch_id()
    for name, (table, fn) in en.ENRICHERS.items():
        store.write_batch("enriched", name, fn(tables[table]), batch_id)
    written = {name: store.spark.read.parquet(f"{store.root}/enriched/{name}/batch_id={batch_id}")
               for name in en.ENRICHERS}
    profiles = union_all([q.profile_columns(n, df) for n, df in written.items()])
    store.write_batch("reports", "column_profiles", profiles, batch_id)
    store.write_batch("reports", "conversion_errors", q.conversion_errors(tables), batch_id)
    store.publish(batch_id, "build", [f"enriched:{n}" for n in en.ENRICHERS])
    return batch_id


def enrichment_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the enriched tables; one row count per table."""
    store = Store(spark, base_dir, new_run_dir(spark, "enrichment_build"))
    build_enrichment(store, staged_tables(spark, base_dir))
    return union_all([store.built("enriched", n).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(n).alias("table_name"), "row_count") for n in en.ENRICHERS])


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reset for a reload, then rebuild.

    When no Facebook page is marked complete, the staged tables are dropped
    (published as a reset) and the state is reset: counters 0, cursors empty,
    nothing complete. The warehouse is dropped children first (the comment
    table, then the fact, then the dimensions) by publishing a new build over
    the reloaded staged tables. Returns the resulting table sizes.
    """
    store = Store(spark, base_dir, new_run_dir(spark, "full_refresh"))
    state = store.state("page_state")
    fb_done = state.where((F.col("platform") == "Facebook") & F.coalesce("completed", F.lit(False))).limit(1)
    drop_staged = fb_done.isEmpty()
    if drop_staged:
        batch_id = store.next_batch_id(STAGED_TABLES)
        reg = stt.registry_pages(read_table(spark, base_dir, "brand_pages"))
        reset = reg.unionByName(state.select(*stt.PAGE)).distinct().select(
            *stt.PAGE, F.lit(False).alias("completed"), F.lit(0).cast("bigint").alias("posts_scraped"),
            F.lit(0).cast("bigint").alias("comments_scraped"), F.lit("").alias("last_seen_post_id"),
            F.lit(None).cast("timestamp").alias("last_scraped_at"))
        store.write_batch("state", "page_state", reset, batch_id)
        empty_keys = read_table(spark, base_dir, "seen_keys").limit(0)
        store.write_batch("state", "seen_keys", empty_keys, batch_id)
        store.publish(batch_id, "reset", list(STAGED_TABLES) + ["state:page_state", "state:seen_keys"])
    loading.run_full_load(spark, base_dir, store)
    staged = Staged(fb_posts=store.staged("staged_fb_posts"), fb_comments=store.staged("staged_fb_comments"),
                    ig_posts=store.staged("staged_ig_posts"), ig_comments=store.staged("staged_ig_comments"))
    build_warehouse(store, staged)
    rows = [(t, store.staged(t)) for t in STAGED_TABLES] + [(n, store.built("warehouse", n)) for n in STAR_TABLES]
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count",
                              F.lit(drop_staged).alias("staged_dropped")) for name, df in rows])
