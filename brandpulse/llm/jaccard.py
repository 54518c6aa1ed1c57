"""Near duplicates: sets of word n-grams whose Jaccard similarity reaches a threshold.

The join is exact and returns classes of linked documents, so it never lists all
pairs of a large group. It works in these steps:

* Equal sets are one class with one representative.
* Each representative is indexed under its rarest n-grams, as many as a similar set
  cannot miss. The position of an n-gram in that order and the sizes of the sets
  bound the overlap, which skips most entries of an index list unseen.
* Short lists give candidate pairs, which are verified.
* A long list is answered through one of its sets, the hub: the others are compared
  with the hub alone and kept as their differences from it. Sets similar to the hub are
  linked through it. Any other set can only be similar to sets that share one of its
  differences, and how similar follows from the differences without reading the sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.batches import limit_batches
from brandpulse.llm.components import connected_components
from brandpulse.llm.filters import bitmaps, filter_bits, flag_possible, slot_of
from brandpulse.llm.words import ASCII_LOWER, hash_ngrams, hash_words
from brandpulse.llm.storage import stored

#: Index lists up to this length give all their pairs; longer ones go through a hub.
SHORT_LIST = 32
#: Sets of one hub that are compared with each other at a time.
BLOCK = 1024


def shingles(text: bytes | None, n: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams; all words as one if there are
    fewer than ``n``, nothing without words. Words end at ASCII white space and A-Z count as a-z."""
    words = hash_words((text or b"").translate(ASCII_LOWER).split())
    return np.unique(hash_ngrams(words, min(n, len(words)))) if len(words) else words


def _frequent(batches: Iterator[pa.RecordBatch], n: int, least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text, n) for text in batch["text"].to_pylist()]
        if sets:
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= least
            yield pa.RecordBatch.from_arrays([found[often].view(np.int64), counts[often]], ["shingle", "n"])


def frequent_shingles(texts: DataFrame, n: int, limit: int = 1 << 18) -> np.ndarray:
    """The n-grams found in most documents, the most frequent first, at most ``limit``.
    They only set the order in which a set's n-grams are indexed. Any order gives the same
    links; one that puts frequent n-grams last keeps the index lists short."""
    counts = texts.mapInArrow(lambda batches: _frequent(batches, n, 2), "shingle long, n long")
    top = counts.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(limit)
    return top.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64)


def _indexed(batches: Iterator[pa.RecordBatch], n: int, share: Fraction, order) -> Iterator[pa.RecordBatch]:
    frequent = order.value
    by_hash = np.argsort(frequent)
    known = frequent[by_hash]
    for batch in batches:
        sizes, digests, rare, prefixes = [], [], [], []
        for text in batch["text"].to_pylist():
            found = shingles(text, n)
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            rank = np.full(len(found), -1)
            if len(known):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                same = known[at] == found
                rank[same] = len(known) - by_hash[at[same]]
            rare.append(int((rank < 0).sum()))
            # A similar set holds at least this share of the set, so it cannot miss all of these.
            first = len(found) - int(-(-len(found) * share // 1)) + 1
            prefixes.append(found[np.lexsort((found, rank))[:first]].view(np.int64) if len(found) else found.view(np.int64))
        offsets = np.cumsum([0] + [len(p) for p in prefixes]).astype(np.int32)
        flat = np.concatenate(prefixes) if prefixes else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(rare, pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["id", "size", "digest", "rare", "prefix"])


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text, n).tobytes() for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], ["id", "set"])


def _unpack(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint64) for value in column.to_pylist()]


def _similar(shared, total, threshold: Fraction):
    """Whether sets with ``total`` elements together, of which ``shared`` are in both, reach the threshold."""
    return threshold.denominator * shared >= threshold.numerator * (total - shared)


def _verified(batches: Iterator[pa.RecordBatch], threshold: Fraction) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [_similar(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b), threshold)
                for a, b in zip(_unpack(batch["set_a"]), _unpack(batch["set_b"]), strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _differences(batches: Iterator[pa.RecordBatch], threshold: Fraction) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near, apart = [], []
        for hub, own in zip(_unpack(batch["set_a"]), _unpack(batch["set_b"]), strict=True):
            change = np.setxor1d(hub, own, assume_unique=True)
            near.append(_similar((len(hub) + len(own) - len(change)) // 2, len(hub) + len(own), threshold))
            apart.append(change.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["a"], batch["b"], batch["size_b"], pa.array(near, pa.bool_()), pa.array(apart, pa.binary())],
            ["hub", "id", "size", "near", "change"])


def _linked_in_block(threshold: Fraction):
    """Links between the sets of one block that are not similar to their hub and the
    sets of another, from their differences: enough links to connect what is connected."""

    def linked(table: pa.Table) -> pa.Table:
        ids, sizes = table["id"].to_numpy(), table["size"].to_numpy()
        far, near = table["far"].to_numpy(zero_copy_only=False), table["near"].to_numpy(zero_copy_only=False)
        changes = [np.frombuffer(value, np.uint64) for value in table["change"].to_pylist()]
        lengths = np.array([len(c) for c in changes])
        rows, others = np.flatnonzero(far), np.flatnonzero(~far)
        place = np.zeros(len(ids), np.int64)
        place[rows], place[others] = np.arange(len(rows)), np.arange(len(others))
        flat, owner = np.concatenate(changes), np.repeat(np.arange(len(ids)), lengths)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        shared = np.zeros((len(rows), len(others)), np.int32)
        for group in np.split(owner, np.flatnonzero(flat[1:] != flat[:-1]) + 1):
            if len(group) > 1:
                a, b = group[far[group]], group[~far[group]]
                if len(a) and len(b):
                    shared[np.ix_(place[a], place[b])] += 1
        total = sizes[rows][:, None] + sizes[others][None, :]
        apart = lengths[rows][:, None] + lengths[others][None, :] - 2 * shared
        a, b = np.nonzero(_similar((total - apart) // 2, total, threshold))
        a, b, through_hub = ids[rows[a]], ids[others[b]], near[others[b]]
        # All sets near the hub are linked already: one link to any of them is enough.
        first = np.unique(a[through_hub], return_index=True)[1]
        a = np.concatenate([a[~through_hub], a[through_hub][first]])
        b = np.concatenate([b[~through_hub], b[through_hub][first]])
        return pa.table(dict(zip("ab", _forest(a, b), strict=True)))

    return linked


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the links that connect parts which the links before them don't."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    keep = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        x, y = root(x), root(y)
        keep.append(x != y)
        parent[x] = y
    return a[np.array(keep, bool)], b[np.array(keep, bool)]


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with both sets; each side is joined on its own."""
    a, b = (sets.select(F.col("id").alias(k), F.col("set").alias(f"set_{k}")) for k in "ab")
    return pairs.join(b, "b").join(a, "a")


def _with_partner(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose key is in ``keys``, and by chance a few others, without a shuffle."""
    bits = filter_bits(keys.count())
    maps = bitmaps(keys.select(slot_of(F.col(key), bits).alias("slot")))
    return flag_possible(rows, F.col(key), maps, bits).where("possible").drop("possible")


def _candidates(listed: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs (a < b) from the short lists whose sizes, positions and number of shared n-grams allow a link."""
    low, high = threshold.numerator, threshold.denominator
    frequent = listed.groupBy("id").agg(F.count_if(F.col("n") > SHORT_LIST).alias("frequent"))
    short = listed.where(F.col("n") <= SHORT_LIST).join(frequent, "id")
    a, b = (short.select("list", *[F.col(c).alias(f"{c}_{k}") for c in ("id", "size", "position", "frequent", "band", "bands")])
            for k in "ab")
    both = low * (F.col("size_a") + F.col("size_b"))
    left = F.least(F.col("size_a") - F.col("position_a"), F.col("size_b") - F.col("position_b"))
    # What two sets share is listed for both, or lies beyond the listed part of one of them.
    beyond = F.ceil(low * F.greatest("size_a", "size_b") / high) - 1
    most = F.col("shared") + F.least("frequent_a", "frequent_b") + beyond
    return (a.join(b, "list").where("id_a < id_b and bands_a = greatest(band_a, band_b)")
            .where(high * F.least("size_a", "size_b") >= low * F.greatest("size_a", "size_b"))
            .groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "size_a", "size_b", "frequent_a", "frequent_b")
            .agg(F.count(F.lit(1)).alias("shared"), F.max(left).alias("left"))
            .where(((low + high) * F.col("left") >= both) & ((low + high) * most >= both)).select("a", "b"))


def _links(classes: DataFrame, texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Links (a, b) between representatives that connect exactly what is connected."""
    entries = classes.select("id", "size", "rare", F.posexplode("prefix").alias("position", "shingle"))
    repeated = stored(entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle"), "repeated")
    entries = _with_partner(entries, "shingle", repeated)
    # Sets that link have sizes of the same band or of neighbouring ones: they share one of their two lists.
    width = math.log(threshold.denominator / threshold.numerator) * 1.01
    entries = entries.withColumn("band", F.floor(F.log("size") / width)).withColumn(
        "bands", F.explode(F.array("band", F.col("band") + 1))).withColumn("name", F.xxhash64("shingle", "bands"))
    # Joined on another form of the list's name, so that a long list's entries can be split.
    hubs = entries.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("rare", "id")).alias("least")).where("n > 1")
    hubs = hubs.select(F.bitwise_not("name").alias("list"), "n", F.col("least.id").alias("hub"))
    listed = stored(entries.select(F.bitwise_not("name").alias("list"), "id", "size", "position", "band", "bands").join(
        hubs, "list"), "lists")

    pairs = stored(_candidates(listed, threshold), "pairs")
    members = stored(listed.where(F.col("n") > SHORT_LIST).where("id <> hub").select(
        F.col("hub").alias("a"), F.col("id").alias("b"), F.col("size").alias("size_b")).distinct(), "members")

    # Only the texts of these documents are read again, for their whole sets.
    ids = stored(pairs.unionByName(members.select("a", "b")).select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids")
    sets = stored(_with_partner(texts, "id", ids).join(ids, "id").mapInArrow(
        lambda batches: _sets(batches, n), "id long, set binary"), "sets")

    def verified(some: DataFrame) -> DataFrame:
        return stored(_with_sets(some, sets).mapInArrow(lambda batches: _verified(batches, threshold), "a long, b long"), "links")

    # Copies of one text are mostly similar to the same document. Once each document is compared with
    # its smallest partner, only pairs that this has not connected yet need a look.
    first = verified(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    linked_a, linked_b = (first.select(F.col("b").alias(k), F.col("a").alias(f"to_{k}")) for k in "ab")
    rest = (pairs.join(linked_a, "a", "left").join(linked_b, "b", "left")
            .where("coalesce(to_a, a) <> coalesce(to_b, b) and not a <=> to_b").select("a", "b"))
    direct = first.unionByName(verified(rest))

    around = stored(_with_sets(members, sets).mapInArrow(
        lambda batches: _differences(batches, threshold),
        "hub long, id long, size long, near boolean, change binary"), "around")
    through_hub = around.where("near").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    return direct.unionByName(through_hub).unionByName(_far_links(around, threshold))


def _far_links(around: DataFrame, threshold: Fraction) -> DataFrame:
    """Links of sets that are not similar to their hub, found among the sets around it in
    blocks: every block of such sets meets every block of that hub."""
    counts = around.groupBy("hub").agg(F.count(F.lit(1)).alias("all"), F.count_if(~F.col("near")).alias("far")).where(
        "far > 0").select(F.col("hub").cast("string").alias("key"), *[
            F.ceil(F.col(c) / BLOCK).cast("int").alias(f"{c}_blocks") for c in ("all", "far")])
    placed = around.withColumn("key", F.col("hub").cast("string")).join(counts, "key")

    def block(count: str, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns = ["hub", "id", "size", "near", "change"]
    rows = (placed.where("not near").withColumn("i", block("far_blocks", 1)).withColumn("j", every("all_blocks"))
            .select(*columns, "i", "j", F.lit(True).alias("far")))
    others = (placed.withColumn("j", block("all_blocks", 2)).withColumn("i", every("far_blocks"))
              .select(*columns, "i", "j", F.lit(False).alias("far")))
    return rows.unionByName(others).groupBy("hub", "i", "j").applyInArrow(_linked_in_block(threshold), "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      threshold: float = 0.8) -> DataFrame:
    """The class of linked documents that each document belongs to.

    Two documents link when the Jaccard similarity of their sets of ``n``-word shingles is
    at least ``threshold``. One row per input row: its id, ``n_shingles`` and ``component_id``,
    the smallest id it can reach by links, itself included. A text of fewer than ``n`` words is one
    shingle; null texts and texts without words have none and link with nothing.
    Repeated rows are each returned. Ids must be integers; rows without one get no component.
    """
    threshold = Fraction(threshold).limit_denominator(1000)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    limit_batches(docs.sparkSession)
    order = docs.sparkSession.sparkContext.broadcast(frequent_shingles(texts.select("text"), n))
    indexed = stored(texts.mapInArrow(
        lambda batches: _indexed(batches, n, threshold, order),
        "id long, size long, digest binary, rare long, prefix array<long>"), "indexed")
    classes = stored(indexed.where("size > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
        F.first("rare").alias("rare"), F.first("prefix").alias("prefix")), "classes")
    components = connected_components(_links(classes, texts, n, threshold))
    # Only classes of several documents need a join; again on another form of the digest.
    shared = (classes.join(components, classes.id == components.node, "left")
              .where("copies > 1 or component < id")
              .select(F.hex("digest").alias("key"), F.coalesce("component", "id").alias("component")))
    return (indexed.select("id", "size", F.hex("digest").alias("key")).join(shared, "key", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                       threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that are linked to one with a smaller id, all columns as they were."""
    dropped = (similar_documents(docs, id_col, text_col, n, threshold)
               .where("component_id < " + f"`{id_col}`").select(F.col(id_col).alias("__dropped")))
    return docs.join(dropped, docs[id_col] == dropped["__dropped"], "left_anti")
