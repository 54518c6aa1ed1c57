"""Comparing two replicas of an archive of WARC records by Merkle trees.

Each record is hashed once. Ranges of offsets hash their records in order, and each
further level hashes a fixed number of neighbouring nodes up to one root per file.
Files with equal roots are done; in the others only branches that differ are
followed down, so the work after hashing depends on the damage, not on the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.session import checkpoint_root


def record_digests(records: DataFrame) -> DataFrame:
    """``file``, ``offset``, ``length`` in bytes and SHA-256 ``digest`` of each record
    in ``payload``. A null payload is a record of no bytes; rows without a file or an
    offset have no place in the archive and are left out; a repeated row counts once."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    return (records.where("file is not null and offset is not null")
            .select("file", F.col("offset").cast("long").alias("offset"), F.octet_length(payload).alias("length"),
                    F.sha2(payload, 256).alias("digest")))


def range_nodes(digests: DataFrame, range_bytes: int) -> DataFrame:
    """The lowest level: a hash over the records that begin in each range of
    ``range_bytes``, in order. A range holds no more records than it has bytes."""
    record = F.concat_ws(":", "offset", "length", "digest")
    ordered = F.array_sort(F.collect_set(F.struct("offset", record.alias("record"))))
    return digests.groupBy("file", F.expr(f"offset div {range_bytes}").alias("node")).agg(
        F.sha2(F.array_join(ordered["record"], "\n"), 256).alias("hash"))


def parent_nodes(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level: a hash over up to ``fanout`` neighbouring nodes, in order."""
    ordered = F.array_sort(F.collect_list(F.struct("node", F.concat_ws(":", "node", "hash").alias("entry"))))
    return nodes.groupBy("file", F.expr(f"node div {fanout}").alias("node")).agg(
        F.sha2(F.array_join(ordered["entry"], "\n"), 256).alias("hash"))


def _differing(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys whose value differs or that only one side has, with both values."""
    sides = left.select(*keys, F.col(value).alias("a")).join(right.select(*keys, F.col(value).alias("b")), keys, "full")
    return sides.where(~F.col("a").eqNullSafe(F.col("b")))


def audit_replicas(primary: DataFrame, replica: DataFrame, range_bytes: int = 1 << 18,
                   fanout: int = 16) -> DataFrame:
    """Records that differ between two replicas (columns ``file``, ``offset``, ``payload``).

    One row per record with ``file``, ``offset``, ``status`` (``altered``, ``missing``
    from the replica or ``extra`` in it) and both lengths and digests. Equal replicas
    and two empty ones give no rows.
    """
    checkpoint_root(primary.sparkSession)
    leaves = [record_digests(side).checkpoint() for side in (primary, replica)]
    levels = [[range_nodes(side, range_bytes).checkpoint() for side in leaves]]
    last = levels[0][0].unionByName(levels[0][1]).agg(F.max("node")).first()[0] or 0
    while last > 0:
        levels.append([parent_nodes(side, fanout) for side in levels[-1]])
        last //= fanout
    suspects = _differing(*levels[-1], ["file", "node"], "hash").select("file", "node")
    for below in reversed(levels[:-1]):
        parents = suspects.withColumnRenamed("node", "parent")
        children = [side.withColumn("parent", F.expr(f"node div {fanout}")).join(parents, ["file", "parent"], "left_semi")
                    for side in below]
        suspects = _differing(*children, ["file", "node"], "hash").select("file", "node").checkpoint()
    records = [side.withColumn("node", F.expr(f"offset div {range_bytes}")).join(suspects, ["file", "node"], "left_semi")
               .select("file", "offset", F.struct("length", "digest").alias("record")).distinct() for side in leaves]
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("altered")
    return _differing(*records, ["file", "offset"], "record").select(
        "file", "offset", status.alias("status"),
        F.col("a.length").alias("primary_length"), F.col("b.length").alias("replica_length"),
        F.col("a.digest").alias("primary_digest"), F.col("b.digest").alias("replica_digest"))
