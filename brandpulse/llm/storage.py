"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandpulse.session import new_run_dir

#: Has Spark delete a query's shuffle files when the query ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a fresh folder and read again: like a checkpoint, but compressed and read by column.

    Nothing reads the shuffles behind the table again, so their files go as soon as it is written.
    """
    spark = rows.sparkSession
    path, before = new_run_dir(spark, job), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)
