"""Fingerprints of text versions against plain sets of passages."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from brandpulse.llm.fingerprints import (PASSAGE_END, differing_digests, fingerprint, fingerprint_text, likeness,
                                         passage_digests)


def passages(text):
    return {part for part in re.split(PASSAGE_END, text or "") if part} | {"\n" + (text or "")}


def versions():
    draw = random.Random(4)
    text = [f"Sentence {draw.randrange(10**6)} ends here.{draw.choice(' |')}" for _ in range(900)]
    pairs = [(None, ""), ("", "a"), ("a", "a"), ("One line.", "One line. "), ("a\na\na", "a\na"), ("a\nb", "b\na"),
             ("\n\n\r\n", None), ("é. ü! ñ?", "é. ñ?"), ("x" * 300_000, "x" * 299_999)]
    for size in (3, 20, 60, 300, 900):
        for changed in (0, 1, 5, size // 2, size):
            own, other = text[:size], text[:size]
            for i in draw.sample(range(size), min(size, changed)):
                other[i] = f"Changed {draw.randrange(10**6)}. "
            pairs.append(tuple("".join(lines).replace("|", "\n") for lines in (own, other)))
    return pairs


def test_differences_match_sets_of_passages(spark):
    pairs = versions()
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string").repartition(8)
    rows = rows.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    found = rows.select("i", F.size(differing_digests(F.col("a"), F.col("b"))), likeness(F.col("a"), F.col("b")),
                        fingerprint_text(F.col("a")) == fingerprint_text(F.col("b"))).collect()
    assert len(found) == len(pairs)
    for i, differing, alike, equal in found:
        a, b = map(passages, pairs[i])
        assert differing == len(a ^ b), pairs[i]
        assert abs(alike - len(a & b) / len(a | b)) < 1e-12
        assert equal == ((pairs[i][0] or "") == (pairs[i][1] or "")) == (alike == 1)


def test_the_digests_of_changed_passages_are_recovered(spark):
    texts = spark.createDataFrame([("Same. Old one. End.", "Same. New one. End.")], "a string, b string")
    row = texts.select(differing_digests(fingerprint(F.col("a")), fingerprint(F.col("b"))),
                       F.array_except(passage_digests(F.col("a")), passage_digests(F.col("b"))),
                       F.array_except(passage_digests(F.col("b")), passage_digests(F.col("a")))).first()
    assert sorted(row[0]) == sorted(row[1] + row[2]) and len(row[0]) == 4
