"""Session settings and the shared work folder.

Jobs that write (loads, builds, appends) keep their output under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by every
executor, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every session of this library relies on: UTC wall clock for the
# timestamp formats of the staged tables, adaptive execution for runtime
# broadcast, partition coalescing and skew splitting; streaming state on disk.
SESSION_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "brandpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``; the SparkContext checkpoint folder is
    aligned with it so ``DataFrame.checkpoint()`` writes to the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    jsc = spark.sparkContext._jsc
    current = jsc.getCheckpointDir()
    if not root:
        if current.isPresent():
            root = current.get()
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder there")
    if not current.isPresent():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, under the shared root."""
    return f"{checkpoint_root(spark)}/brandpulse/{job}/{uuid.uuid4().hex}"
