"""Reply rates, shares, hashtags and growth on small made-up rows, and the typed staged tables."""

from __future__ import annotations

import os

import pytest
from brandpulse.plans import builds


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_typed_tables_keep_every_row(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    names = {"Int64": "bigint", "DateTime": "timestamp_ntz", "Date": "date", "String": "string"}
    want = {(r.table_name, r.column_name): names[r.inferred_type] for r in builds.infer_column_types(spark, base).collect()}
    got = builds.typed_staged_tables(spark, base).collect()
    assert {k: v for k, v in want.items()}.items() <= {(r.table_name, r.column_name): r.column_type for r in got}.items()
    for table in {r.table_name for r in got}:
        rows = spark.read.parquet(f"{base}/{table}.parquet").count()
        assert all(r.row_count == rows and r.distinct_values <= r.filled <= rows for r in got if r.table_name == table)
