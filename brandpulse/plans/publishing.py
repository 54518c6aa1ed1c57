"""From staged tables or landed items to a published warehouse in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.operators import publish, reports, star
from brandpulse.operators.conform import conform_comments, conform_posts
from brandpulse.plans import builds, loading
from brandpulse.plans.common import Staged, staged_tables, union_all
from brandpulse.session import new_run_dir
from brandpulse.sources.store import Store
from brandpulse.sources.tables import read_table


def publish_warehouse(store: Store, staged: Staged) -> DataFrame:
    """Build the star with one row per key, set aside the rows that break a constraint, check it
    strictly, and publish the five tables together. Returns the rows in, set aside, repeated and published.

    ``quarantine`` holds the rows set aside, each with the first constraint it breaks."""
    spark, batch_id = store.spark, store.next_batch_id()

    def written(area: str, table: str, rows: DataFrame) -> DataFrame:
        store.write_batch(area, table, rows, batch_id)
        return spark.read.parquet(f"{store.root}/{area}/{table}/batch_id={batch_id}")

    dates = written("warehouse", "dim_date", star.dim_date(spark))
    posts = written("judged", "fact_posts", publish.judge_posts(
        conform_posts(staged.fb_posts, staged.ig_posts, keep=(publish.load_order(),)), dates))
    brands = written("warehouse", "dim_brand", star.dim_brand(staged.fb_posts, staged.ig_posts))
    campaigns = written("warehouse", "dim_campaign", star.dim_campaign(posts))
    fact = written("warehouse", "fact_posts", star.fact_posts(publish.latest_rows(posts, "post_id"), brands, campaigns))
    comments = written("judged", "dim_comments", publish.judge_comments(
        conform_comments(staged.fb_comments, staged.ig_comments, keep=(publish.load_order(),)), fact))
    kept = written("warehouse", "dim_comments", star.dim_comments(publish.latest_rows(comments, "comment_id")))
    for name, judged in (("fact_posts", posts), ("dim_comments", comments)):
        written("quarantine", name, judged.where("broken is not null").withColumnRenamed("broken", "constraint").drop("load_order"))
    builds.publish_checked(store, batch_id, strict=True)

    one, none = F.lit(1), F.lit(0)
    tables = {"dim_date": dates, "dim_brand": brands, "dim_campaign": campaigns, "fact_posts": fact, "dim_comments": kept}
    rows = [table.select(F.lit(name).alias("table_name"), (none if name in ("fact_posts", "dim_comments") else one).alias("input"),
                         none.alias("aside"), one.alias("published")) for name, table in tables.items()]
    rows += [judged.select(F.lit(name).alias("table_name"), one.alias("input"), F.col("broken").isNotNull().cast("int").alias("aside"),
                           none.alias("published")) for name, judged in (("fact_posts", posts), ("dim_comments", comments))]
    counts = union_all(rows).groupBy("table_name").agg(
        F.sum("input").alias("input_rows"), F.sum("aside").alias("set_aside"), F.sum("published").alias("row_count"))
    return counts.select("table_name", "input_rows", "set_aside",
                         (F.col("input_rows") - F.col("set_aside") - F.col("row_count")).alias("duplicates"), "row_count")


def warehouse_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a star schema that passes its own strict checks; one row of counts per table."""
    return publish_warehouse(Store(spark, base_dir, new_run_dir(spark, "warehouse_publish")), staged_tables(spark, base_dir))


def load_and_report(store: Store) -> DataFrame:
    """Load what landed, rebuild the star over old and new rows, and report every brand: what the run
    added, and the totals over everything stored."""
    batch = loading.run_incremental(store.spark, store.base_dir, store)
    staged = Staged(*[store.staged(name) for name in (
        "staged_fb_posts", "staged_fb_comments", "staged_ig_posts", "staged_ig_comments")])
    builds.build_warehouse(store, staged)
    tables = builds.published_star(store)
    fact, brands = tables["fact_posts"], tables["dim_brand"]
    added = (loading.load_result(store, [batch], read_table(store.spark, store.base_dir, "brand_pages"))
             .groupBy(F.col("page").alias("brand_name")).agg(*[F.sum(c).alias(c) for c in ("new_posts", "new_comments")]))
    intents = reports.brand_intent_mix(fact, brands, tables["dim_comments"]).groupBy("brand_name").agg(*[
        F.sum(F.when(F.col("customer_intent") == label, F.col("comments"))).alias(name)
        for name, label in (("complaints", "Customer Complaint"), ("sales_inquiries", "Sales Inquiry"))])

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return (brands.select("brand_name").join(reports.brand_totals(fact, brands), "brand_name", "left")
            .join(added, "brand_name", "left").join(intents, "brand_name", "left")
            .select("brand_name", count("new_posts"), count("new_comments"), count("total_posts"), "total_likes", "total_shares",
                    "total_comments", "avg_likes_per_post", count("complaints"), count("sales_inquiries")))


def landing_to_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run from landed items to the report of every brand."""
    return load_and_report(Store(spark, base_dir, new_run_dir(spark, "landing_to_warehouse")))
