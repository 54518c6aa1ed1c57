"""Bounds on what tasks hand to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession, size: str = "8m") -> None:
    """From now on, the session hands ``size`` of rows to Python at a time. A worker that turns texts into hashes
    needs several times a batch's size and keeps that memory afterwards, and so does the executor that sends them.

    The setting stays, as what an operator returns runs only when its caller reads it.
    """
    spark.conf.set(BATCH_BYTES, size)
