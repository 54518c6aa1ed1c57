"""Customer intents of landed comments, followed as a stream.

The collector fetches a post's comments again and again, so most rows repeat. Each comment, and each post
it stands under, is a member of the group of its page, day and intent. Spark's state store remembers the members
seen, whatever the order of the rows, and lets each pass once. A micro-batch only adds the counts of its
new members, under its own epoch: an epoch that is repeated after a stop overwrites itself. The state has one
short key per member and grows with the comments, not with how often they are fetched; the session settings keep it
in RocksDB, on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.functions.rules import classify_intent
from brandpulse.functions.scalars import date_key
from brandpulse.operators.flatten import flatten_fb_comments
from brandpulse.session import new_run_dir
from brandpulse.sources.raw_items import FB_COMMENT_SCHEMA, with_parsed

COMMENT_ITEM_SCHEMA = "fetch_id bigint, feed_pos int, page string, post_url string, fetched_at timestamp, item string"
GROUP = ["page", "date_key", "customer_intent"]
COUNT_SCHEMA = "page string, date_key int, customer_intent string, comments bigint, posts bigint"


def group_members(items: DataFrame) -> DataFrame:
    """Two rows per comment with text: the comment and its post, as ``kind`` and ``member`` of its group.

    A comment is known by its id, or by its post, author, date and text if it has none."""
    comments = flatten_fb_comments(with_parsed(items, FB_COMMENT_SCHEMA).where("parsed")).where("comment_text <> ''")
    content = F.sha2(F.to_json(F.struct("post_url", "comment_author", "comment_date", "comment_text")), 256)
    own = F.when(F.col("comment_id") != "", F.concat(F.lit("="), "comment_id")).otherwise(content)
    members = F.array(F.struct(F.lit("comment").alias("kind"), own.alias("member")),
                      F.struct(F.lit("post").alias("kind"), F.col("post_url").alias("member")))
    return comments.select("page", date_key("comment_date").alias("date_key"),
                           classify_intent("comment_text").alias("customer_intent"), F.inline(members))


def follow(spark: SparkSession, landing_dir: str, root: str, max_files: int | None = None) -> None:
    """Count every comment item available now under ``root``, then stop. A later call goes on from there."""
    reader = spark.readStream.schema(COMMENT_ITEM_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    items = reader.parquet(f"{landing_dir.rstrip('/')}/fb_comment_items*")

    def add_counts(new: DataFrame, epoch_id: int) -> None:
        counts = new.groupBy(*GROUP).agg(*[F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("comment", "post")])
        counts.write.mode("overwrite").parquet(f"{root}/counts/epoch={int(epoch_id)}")

    query = (group_members(items).dropDuplicates([*GROUP, "kind", "member"]).writeStream.foreachBatch(add_counts)
             .option("checkpointLocation", f"{root}/_stream").trigger(availableNow=True).start())
    query.awaitTermination()


def intent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Comments and posts per page, day and customer intent, over all that was followed."""
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{root}/counts")
    return counts.groupBy(*GROUP).agg(F.sum("comments").alias("comments"), F.sum("posts").alias("posts"))


def live_intent_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow all landed Facebook comments and count them per page, day and intent, each comment once."""
    root = new_run_dir(spark, "live_intent_monitor")
    follow(spark, base_dir, root)
    return intent_counts(spark, root)
