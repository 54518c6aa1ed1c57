"""Constraint checks on hand-made star tables."""

from __future__ import annotations

from brandpulse.operators import quality


def star(spark, posts, comments):
    return {
        "dim_date": spark.createDataFrame([(20240101,), (20240102,), (20240102,)], "date_key int"),
        "dim_brand": spark.createDataFrame([(1,), (None,)], "brand_id int"),
        "dim_campaign": spark.createDataFrame([], "campaign_id int"),
        "fact_posts": spark.createDataFrame(posts, "post_id string, brand_id int, campaign_id int, date_key int"),
        "dim_comments": spark.createDataFrame(comments, "comment_id string, post_id string"),
    }


def test_repeats_orphans_nulls_and_long_ids_are_counted(spark):
    tables = star(spark, [("a", 1, 7, 20240101), ("a", 2, 7, None), ("a", 2, None, 20240103), (None, None, 8, 20240102)],
                  [("c", "a"), ("c", "b"), ("d", "b"), ("x" * 101, None), (None, "a")])
    assert {tuple(r) for r in quality.check_primary_keys(tables).collect()} == {
        ("dim_date", "date_key", 1, 1), ("dim_brand", "brand_id", 0, 0), ("dim_campaign", "campaign_id", 0, 0),
        ("fact_posts", "post_id", 1, 2), ("dim_comments", "comment_id", 1, 1)}
    assert {tuple(r) for r in quality.check_foreign_keys(tables).collect()} == {
        ("FK_Posts_Date", 1, 1), ("FK_Posts_Brand", 2, 1), ("FK_Posts_Campaign", 3, 2), ("FK_Comments_Post", 2, 1)}
    assert {tuple(r) for r in quality.check_not_null(tables).collect()} == {
        ("dim_date", "date_key", 0, 0), ("dim_brand", "brand_id", 1, 0), ("dim_campaign", "campaign_id", 0, 0),
        ("fact_posts", "post_id", 1, 0), ("fact_posts", "brand_id", 1, 0), ("fact_posts", "campaign_id", 1, 0),
        ("fact_posts", "date_key", 1, 0), ("dim_comments", "comment_id", 1, 1), ("dim_comments", "post_id", 1, 0)}
    violations = {tuple(r)[:3]: r.violations for r in quality.warehouse_checks(tables).collect()}
    assert len(violations) == 19 and violations["primary_key", "fact_posts", "post_id"] == 3
    assert violations["max_length", "dim_comments", "comment_id"] == 1


def test_empty_tables_have_no_violations(spark):
    tables = {name: table.limit(0) for name, table in star(spark, [("a", 1, 1, 1)], [("c", "a")]).items()}
    checks = quality.warehouse_checks(tables).collect()
    assert len(checks) == 19 and all(r.violations == 0 for r in checks)
