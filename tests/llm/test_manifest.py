"""Manifest roots and proofs against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from brandpulse.llm import manifest
from brandpulse.llm.manifest import dataset_proofs, fold_proof, leaf_digest, siblings_digest

SCHEMA = "doc_id long, lang string, text string, tree string, number int"
FIELDS = ["doc_id", "lang", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(nodes):
    """The root of ``nodes`` and each node's siblings from the bottom up."""
    found, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for siblings, place in zip(found, places):
            siblings += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        places = [place // 2 for place in places]
    return nodes[0], found


def brute_force(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: climb(groups[name]) for name in names}
    root, above = climb([trees[name][0] for name in names])
    return sorted((node, trees[name][0], root, digest("".join(own + rest)))
                  for name, rest in zip(names, above) for node, own in zip(groups[name], trees[name][1]))


@pytest.mark.parametrize("step", [1, 2, 8])
def test_proofs_match_a_tree_built_node_by_node(spark, monkeypatch, step):
    monkeypatch.setattr(manifest, "STEP", step)
    sizes = {"en": 37, "fr": 16, None: 5, "": 1, "é": 2, "z": 3}
    rows = [(i * 7 % 101 + 1000 * len(lang or "-"), lang, f"text {i} é" if i % 5 else None, None, i)
            for lang, size in sizes.items() for i in range(size)]
    rows += [rows[0], rows[0], (None, "en", "", None, 1), (3, "en", "x" * 200_000, None, 1)]
    proofs = dataset_proofs(spark.createDataFrame(rows, SCHEMA), FIELDS, keep=["number"])
    assert proofs.columns == ["doc_id", "number", "leaf", "subroot", "root", "proof"]
    found = proofs.select("leaf", "subroot", "root", siblings_digest(F.col("proof")))
    assert sorted(tuple(row) for row in found.collect()) == brute_force(rows)
    assert proofs.where(fold_proof(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "en", "a", None, i) for i in range(300)], SCHEMA)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 7, "b").otherwise(F.col("text")))
    received = changed.select("doc_id", leaf_digest(FIELDS).alias("received"))
    checked = dataset_proofs(docs, FIELDS).join(received, "doc_id")
    wrong = checked.where(fold_proof(F.col("received"), F.col("proof")) != F.col("root"))
    assert [row.doc_id for row in wrong.collect()] == [7]


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, 1)], SCHEMA)
    row = dataset_proofs(docs, FIELDS).first()
    assert row.leaf == row.subroot == row.root == digest("1:1--") and row.proof == []
    assert dataset_proofs(docs.limit(0), FIELDS).count() == 0
