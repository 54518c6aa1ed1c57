"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from brandpulse.llm import hard_negatives
from brandpulse.llm.hard_negatives import mine_hard_negatives
from brandpulse.llm.storage import stored

SCHEMA = "vec_id long, embedding array<double>, label int, score string, anchors int"


def brute_force(rows, anchor, positives, negatives, low, high, scale):
    usable = {i: (label, [math.floor(scale * x) for x in vector]) for i, vector, label in rows
              if i is not None and label is not None and vector is not None
              and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for a, (label, vector) in usable.items():
        if not anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i) for i, (_, other) in usable.items() if i != a)
        near = [(-s, i) for s, i in scores if usable[i][0] == label][:positives]
        for score, positive in near:
            hard = [(i, -s) for s, i in scores if usable[i][0] != label and low * score <= -100 * s <= high * score]
            found |= {(a, positive, rank, i, score, s) for rank, (i, s) in enumerate(hard[:negatives], 1)}
    return found


@pytest.mark.parametrize("block_rows", [4096, 7])
def test_matches_a_plain_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-0.2, 0.6) for _ in range(4)], draw.randrange(3)) for i in range(120)]
    rows += [(200 + i, rows[10][1], i % 3) for i in range(20)]
    rows += [(300, None, 1), (301, [0.1, None, 0.2, 0.3], 1), (302, [math.nan] * 4, 1), (303, [math.inf] * 4, 1),
             (304, rows[0][1], None), (None, rows[0][1], 1), (305, [0.5], 1), (306, [], 2), (307, [0.4] * 4, 77),
             (308, [30000.5] * 4, 1), (309, [-40000.0, 90000.0, 1.0, 1.0], 1), (310, [20000.0] * 4, 2)]
    table = spark.createDataFrame([(*row, None, 1) for row in [*rows, *rows[:5]]], SCHEMA)
    found = mine_hard_negatives(table, F.col("id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, lambda i: i % 5 == 0, 5, 3, 50, 95, 256)


def test_blocks_are_not_collected_however_small_their_files(spark):
    rows = spark.createDataFrame([(i, "a", [0.0] * 4) for i in range(9)], "id long, label string, vector array<double>")
    dealt = stored(hard_negatives.blocks(rows, "block", 3, 4), "vector_blocks")
    pairs = hard_negatives.pair_blocks(rows, 2, dealt, 3, 4)
    assert pairs.count() == 6
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_without_anchors_or_rows_give_nothing(spark):
    table = spark.createDataFrame([(1, [0.5], 1, None, 1), (2, [0.5], 1, None, 1)], SCHEMA)
    assert mine_hard_negatives(table, F.col("id") > 5).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
