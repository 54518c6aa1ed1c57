"""A Merkle manifest of a dataset: one digest vouches for every row, and a short proof for each row.

Rows are leaves of one tree per group, and the groups' roots are leaves of a last tree above them. Only
every few levels are stored: rows ``STEP`` levels apart, in aligned subtrees of bounded size. A proof
needs the siblings on the way up, most of them on levels that were not stored. They are computed again from
the stored nodes below, one subtree at a time, handed to its rows and dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.llm.storage import stored

#: Levels from one stored level to the next; a subtree between them has at most 2 ** STEP nodes.
STEP = 8


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: list[str]) -> Column:
    """The digest of a row's fields: each ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [F.col(field).cast("string") for field in fields]
    return digest(*[F.when(text.isNull(), "-").otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts])


@dataclass
class Tree:
    """Stored levels of the trees, from the leaves up, and each tree's root.

    A level has one row per subtree: ``tree``, ``place`` (its number on the next stored level), ``rise``
    (levels from its nodes to its top) and ``nodes`` in order, with ``node`` (the digest) and ``row``.
    """
    levels: list[DataFrame]
    roots: DataFrame


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their number within their ``tree``, from 0, and the tree's ``size``.

    Leaves are sorted into ranges, so a large tree spreads over many tasks; a leaf's number is the
    count of its tree's leaves in earlier ranges plus its number in its own."""
    keys = [F.asc_nulls_first(column) for column in order]
    ranged = stored(leaves.repartitionByRange("tree", *keys).withColumn("range", F.spark_partition_id()), "leaves")
    by_tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "range").count().select(
        "tree", "range", F.sum("count").over(by_tree).alias("size"),
        (F.sum("count").over(by_tree.orderBy("range")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*keys)) - 1
    return ranged.withColumn("within", within).join(counts, ["tree", "range"]).select(
        "tree", (F.col("before") + F.col("within")).alias("number"), "size", "node", "row")


def subtrees(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``number``, ``height`` of the tree above them, ``node``, ``row``) in aligned groups."""
    members = F.sort_array(F.collect_list(F.struct("number", "node", "row")))
    return nodes.groupBy("tree", F.shiftright("number", STEP).alias("place"), "height").agg(members.alias("nodes")).select(
        "tree", "place", "height", F.least("height", F.lit(STEP)).alias("rise"),
        F.transform("nodes", lambda member: F.struct(member.node.alias("node"), member.row.alias("row"))).alias("nodes"))


def regenerate(nodes: Column, rise: Column) -> Column:
    """All levels of a subtree from its lowest ``nodes`` to its top, each a list of digests. Every two
    neighbours make a node of the next level, and so does a last one alone."""
    def add_level(levels: Column, level: Column) -> Column:
        below = F.element_at(levels, -1)
        pairs = F.sequence(F.lit(0), F.shiftright(F.size(below) - 1, 1))
        above = F.transform(pairs, lambda i: F.sha2(F.array_join(F.slice(below, 2 * i + 1, F.lit(2)), ""), 256))
        return F.when(level <= rise, F.concat(levels, F.array(above))).otherwise(levels)

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEP)), F.array(nodes), add_level)


def build_tree(leaves: DataFrame, order: list[str]) -> Tree:
    """Trees over ``leaves`` (``tree``, ``node``, ``row``), whose order within a tree is by columns ``order``."""
    # The number of levels above n leaves is that of the binary digits of n - 1.
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    nodes, levels = numbered(leaves, order).withColumn("height", height), []
    while True:
        levels.append(stored(subtrees(nodes), "manifest"))
        top = F.element_at(regenerate(F.col("nodes.node"), F.col("rise")), -1)[0]
        nodes = levels[-1].select("tree", F.col("place").alias("number"), (F.col("height") - F.col("rise")).alias("height"),
                                  top.alias("node"), F.lit(None).cast("string").alias("row"))
        if levels[-1].where(F.col("height") > F.col("rise")).isEmpty():
            return Tree(levels, nodes.select("tree", F.col("node").alias("root")))


def prove(tree: Tree, above: DataFrame) -> DataFrame:
    """``row``, ``node``, ``proof`` and the columns of ``above`` for each leaf. ``above`` has one row per tree
    with ``tree`` and ``proof``, the part of the proof from the tree's root on.

    A proof has one entry for each level on the way up: the ``sibling``, null for a node that stands alone,
    and whether it stands to the ``left``."""
    passed = [column for column in above.columns if column not in ("tree", "proof")]
    above = above.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(tree.levels):
        known = level.join(above, ["tree", "place"]).withColumn("levels", regenerate(F.col("nodes.node"), F.col("rise")))
        members = known.select("tree", "place", "rise", "levels", F.col("proof").alias("rest"), *passed,
                               F.posexplode("nodes").alias("i", "member"))

        def entry(nodes: Column, step: Column) -> Column:
            number = F.call_function("shiftright", F.col("i"), step)
            return F.struct(F.get(nodes, number.bitwiseXOR(F.lit(1))).alias("sibling"), (number % 2 == 1).alias("left"))

        own = F.transform(F.slice("levels", F.lit(1), F.col("rise")), entry)
        above = members.select("tree", (F.col("place") * (1 << STEP) + F.col("i")).alias("place"), *passed,
                               F.concat(own, "rest").alias("proof"), "member.node", "member.row")
        leaves, above = above, above.drop("node", "row")
    return leaves.select("row", "node", "proof", *passed)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of a proof."""
    def step(node: Column, entry: Column) -> Column:
        sibling = F.coalesce(entry.sibling, F.lit(""))
        return F.when(entry.left, digest(sibling, node)).otherwise(digest(node, sibling))

    return F.aggregate(proof, leaf, step)


def siblings_digest(proof: Column) -> Column:
    """One digest of a proof's siblings, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda entry: entry.sibling), ""), 256)


def dataset_proofs(docs: DataFrame, fields: list[str], group_col: str = "lang", id_col: str = "doc_id",
                   keep: list[str] | None = None) -> DataFrame:
    """The manifest's proof for each row of ``docs``.

    Returns the id, the columns ``keep``, and ``leaf``, ``subroot`` (of the row's group), ``root`` (of the
    dataset) and ``proof``. Leaves stand in order of their ids, rows that repeat an id in order of their
    digests; groups in order of their values as bytes. Null ids and groups come first, and null is
    a group of its own. An empty table gives no rows and has no root.
    """
    # A group's name starts with a sign, so that null differs from an empty text and sorts before it.
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(name.alias("tree"), leaf_digest(fields).alias("node"),
                         F.struct(F.col(id_col), *(keep or [])).alias("row"))
    groups = build_tree(leaves, [f"row.{id_col}", "node"])
    top = build_tree(groups.roots.select(F.lit("").alias("tree"), F.col("root").alias("node"), F.col("tree").alias("row")), ["row"])
    no_proof = F.array().cast("array<struct<sibling:string,left:boolean>>")
    above = prove(top, top.roots.withColumn("proof", no_proof)).select(
        F.col("row").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    return prove(groups, above).select("row.*", F.col("node").alias("leaf"), "subroot", "root", "proof")
