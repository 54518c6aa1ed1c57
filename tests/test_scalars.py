"""Scalar helpers: falsy fallbacks, counts, IDs, date keys and wall-clock times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brandpulse.functions import scalars as s


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


def test_counts(spark):
    cases = {"12": 12, "3.0": 3, "2.5": 3, "-2.5": -3, " 7 ": 0, "n/a": 0, "": 0, "1.2K": 0, None: 0, "-1": -1}
    for v, want in cases.items():
        assert one(spark, s.count_or_zero("v"), v) == want, v


def test_clean_likes(spark):
    for v, want in {"12": 12, " 7 ": 7, "n/a": 0, None: 0, "3.0": 3, "99999999999": 0}.items():
        assert one(spark, s.clean_likes("v"), v) == want, v


def test_first_nonzero(spark):
    df = spark.createDataFrame([("0", "4"), ("2", "4"), (None, None), ("x", "5")], "a string, b string")
    got = [r.x for r in df.select(s.first_nonzero_count("a", "b").alias("x")).collect()]
    assert got == [4, 2, 0, 5]


def test_exact_bigint(spark):
    assert one(spark, s.exact_bigint("v"), "3000000000009186514") == 3000000000009186514
    assert one(spark, s.exact_bigint("v"), "99999999999999999999") is None
    assert one(spark, s.exact_bigint("v"), "12.0") is None
    assert one(spark, s.exact_bigint(s.strip_point_zero("v")), "1200000000000508.0") == 1200000000000508


def test_date_keys(spark):
    cases = {"2026-05-13T23:59:00.000Z": 20260513, "1778688000": None, "2026-02-30": None, "": None,
             "2026-05-13 10:00:00": 20260513}
    for v, want in cases.items():
        assert one(spark, s.date_key("v"), v) == want, v


def test_local_ts(spark):
    assert one(spark, s.local_ts("v"), "2026-05-13T10:15:00.000Z") == dt.datetime(2026, 5, 13, 10, 15)
    assert one(spark, s.local_ts("v"), "2026-05-13 23:59:59") == dt.datetime(2026, 5, 13, 23, 59, 59)
    assert one(spark, s.local_ts("v"), "2026-5-13 10:00:00") is None
    assert one(spark, s.local_ts("v"), "2026-02-30T10:00:00") is None


def test_load_instant_local_form(spark):
    utc = one(spark, s.load_instant("v"), "2026-05-13T16:18:47.802430+00:00")
    local = one(spark, s.load_instant("v"), "2026-05-13 21:18:47")
    assert (utc - local).total_seconds() < 1


def test_text_cut_counts_code_points(spark):
    text = "é" * 501
    assert len(one(spark, s.cut("v", 500), text)) == 500
    assert one(spark, F.length(s.cut("v", 500)), "😍" * 600) == 500


def test_lists(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "v array<string>")
    got = [(r.j, r.n, r.f) for r in df.select(s.join_list("v").alias("j"), s.list_size("v").alias("n"),
                                              s.first_element("v").alias("f")).collect()]
    assert got == [("a, b", 2, "a"), ("", 0, ""), ("", 0, "")]
