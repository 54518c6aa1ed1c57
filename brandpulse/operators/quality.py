"""Data-quality queries over the star and the staged tables.

Spark's Parquet tables do not enforce keys, so each constraint is a query that
returns its violations; a strict build raises before it publishes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.functions.scalars import DATETIME_PREFIX, INTEGER_TEXT

# Primary keys of the star schema, as (table, column), with the foreign key that refers to each, as (name, table, column).
# None of these columns may be null.
KEYS = (
    (("dim_date", "date_key"), ("FK_Posts_Date", "fact_posts", "date_key")),
    (("dim_brand", "brand_id"), ("FK_Posts_Brand", "fact_posts", "brand_id")),
    (("dim_campaign", "campaign_id"), ("FK_Posts_Campaign", "fact_posts", "campaign_id")),
    (("fact_posts", "post_id"), ("FK_Comments_Post", "dim_comments", "post_id")),
    (("dim_comments", "comment_id"), None),
)
COMMENT_ID_LIMIT = 100
# Published names of the warehouse tables, in load-check order.
TABLE_NAMES = (("dim_date", "Dim_Date"), ("dim_brand", "Dim_Brand"), ("dim_campaign", "Dim_Campaign"),
               ("fact_posts", "Fact_Posts"), ("dim_comments", "Dim_Comments"))


def _union(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def _key_uses(tables: dict[str, DataFrame]) -> DataFrame:
    """Every use of a key as (key_set, key, parents, children), from one pass over each table."""
    columns: dict[str, list[Column]] = {}
    for key_set, (primary, foreign) in enumerate(KEYS):
        for table, column, parents in [(*primary, 1), *([(*foreign[1:], 0)] if foreign else [])]:
            columns.setdefault(table, []).append(F.struct(
                F.lit(key_set).alias("key_set"), F.col(column).cast("string").alias("key"),
                F.lit(parents).alias("parents"), F.lit(1 - parents).alias("children")))
    # A use that counts for nothing keeps the keys of empty tables in the result.
    spark = next(iter(tables.values())).sparkSession
    none = spark.range(len(KEYS)).select(F.col("id").cast("int").alias("key_set"), F.lit(None).cast("string").alias("key"),
                                         F.lit(0).alias("parents"), F.lit(0).alias("children"))
    return _union([none, *(tables[table].select(F.inline(F.array(*uses))) for table, uses in columns.items())])


def key_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per entry of ``KEYS`` with all that its checks count.

    Primary and foreign keys are grouped together: a value with several parents repeats, one with
    children alone is an orphan. Common values are counted before the shuffle, so none is hot.
    """
    per_key = _key_uses(tables).groupBy("key_set", "key").agg(F.sum("parents").alias("parents"), F.sum("children").alias("children"))
    known = F.col("key").isNotNull()
    repeated, orphan = known & (F.col("parents") > 1), known & (F.col("parents") == 0)

    def total(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return per_key.groupBy("key_set").agg(
        total(F.col("parents"), ~known).alias("null_parents"), total(F.col("children"), ~known).alias("null_children"),
        total(F.col("parents"), F.length("key") > COMMENT_ID_LIMIT).alias("long_parents"),
        F.count_if(repeated).alias("repeated_values"), total(F.col("parents"), repeated).alias("repeated_rows"),
        F.count_if(orphan).alias("orphan_values"), total(F.col("children"), orphan).alias("orphan_rows"))


def _per_key(tables: dict[str, DataFrame], schema: str, rows_of: Callable[[tuple, tuple | None], list[tuple]]) -> DataFrame:
    """The rows that ``rows_of`` makes of each key's summary; text stands for itself, columns for counts."""
    names = schema.split()
    rows = F.lit(None)
    for key_set, (primary, foreign) in enumerate(KEYS):
        own = [F.struct(*[(F.lit(value) if isinstance(value, str) else value).alias(name) for name, value in zip(names, row, strict=True)])
               for row in rows_of(primary, foreign)]
        if own:
            rows = F.when(F.col("key_set") == key_set, F.array(*own)).otherwise(rows)
    return key_summary(tables).select(F.inline(rows))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null rows per key column; rows over the comment-id length limit."""
    none = F.lit(0).cast("bigint")
    return _per_key(tables, "table_name column_name null_rows too_long", lambda primary, foreign: [
        (*primary, F.col("null_parents"), none if foreign else F.col("long_parents")),
        *([(*foreign[1:], F.col("null_children"), none)] if foreign else [])])


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null values that repeat, and the rows beyond the first of each."""
    return _per_key(tables, "table_name column_name repeated_values surplus_rows", lambda primary, _: [
        (*primary, F.col("repeated_values"), F.col("repeated_rows") - F.col("repeated_values"))])


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null key has no parent row, and the distinct such keys."""
    return _per_key(tables, "fk_name orphan_rows orphan_values", lambda _, foreign: [
        (foreign[0], F.col("orphan_rows"), F.col("orphan_values"))] if foreign else [])


def relationship_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Each declared foreign key with its tables, columns and orphan rows."""
    return _per_key(
        tables, "fk_name parent_table parent_column referenced_table referenced_column orphan_rows",
        lambda primary, foreign: [(*foreign, *primary, F.col("orphan_rows"))] if foreign else [])


def table_row_counts(tables: dict[str, DataFrame], names: tuple[tuple[str, str], ...] = TABLE_NAMES) -> DataFrame:
    """(table_name, row_count) for the warehouse tables."""
    return _union([tables[t].agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(label).alias("table_name"), "row_count") for t, label in names])


def warehouse_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """All constraint checks as (check, table_name, column_name, violations): 19 rows."""
    return _per_key(tables, "check table_name column_name violations", lambda primary, foreign: [
        ("not_null", *primary, F.col("null_parents")), ("primary_key", *primary, F.col("repeated_rows")),
        *([("not_null", *foreign[1:], F.col("null_children")), ("foreign_key", *foreign[1:], F.col("orphan_rows"))] if foreign
          else [("max_length", *primary, F.col("long_parents"))])])


def table_previews(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Small ordered previews: first rows by key (all of the two small dimensions)."""
    spec = (("dim_date", "date_key", n), ("dim_brand", "brand_id", None), ("dim_campaign", "campaign_id", None),
            ("fact_posts", "post_id", n), ("dim_comments", "comment_id", n))
    parts = []
    for table, key, limit in spec:
        df = tables[table].select(F.col(key).alias("_k")).orderBy(F.col("_k").asc_nulls_last())
        if limit is not None:
            df = df.limit(limit)
        w = Window.orderBy(F.col("_k").asc_nulls_last())
        parts.append(df.select(F.lit(table).alias("table_name"), F.row_number().over(w).cast("int").alias("position"),
                               F.coalesce(F.col("_k").cast("string"), F.lit("")).alias("row_key")))
    return _union(parts)


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, empty texts, distinct values, min and max as text.

    Nulls, empties, min and max come from one aggregate over the table.
    Distinct counts come from an unpivot to (column, value) and a grouped
    distinct, which combines map-side instead of expanding the rows once per
    column inside a single aggregate.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"),
                 (F.count_if(c == "") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")).alias(f"e{i}"),
                 _text(F.min(c), f.dataType).alias(f"lo{i}"), _text(F.max(c), f.dataType).alias(f"hi{i}")]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                                          F.col(f"e{i}").alias("empties"), F.col(f"lo{i}").alias("min_value"),
                                          F.col(f"hi{i}").alias("max_value")) for i, f in enumerate(fields)]))
    stats = one.select(F.col("_rows").alias("rows"), stack.alias("s")).select("rows", "s.*")
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("string").alias("v"))
        for f in fields])).alias("c")).select("c.*").where(F.col("v").isNotNull())
    distinct = cells.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return (stats.join(distinct, "column_name", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "empties",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    "min_value", "max_value"))


# Casts of the enrichment, as (table, column, target type, strip apostrophes first).
ENRICHMENT_CASTS = (
    ("staged_fb_posts", "post_id", "bigint", False),
    ("staged_fb_comments", "post_id", "bigint", False),
    ("staged_ig_posts", "post_id", "bigint", False),
    ("staged_ig_comments", "post_id", "bigint", False),
    ("staged_ig_comments", "comment_id", "bigint", True),
    ("staged_fb_comments", "comment_likes", "bigint", False),
    ("staged_fb_posts", "posted_at", "timestamp_ntz", False),
    ("staged_ig_posts", "posted_at", "timestamp_ntz", False),
    ("staged_fb_comments", "comment_date", "timestamp_ntz", False),
    ("staged_ig_comments", "comment_posted_at", "timestamp_ntz", False),
)


def cast_ok(c: Column, target: str) -> Column:
    """Whether a text value survives the enrichment's cast."""
    if target == "bigint":
        return c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull()
    head = F.regexp_replace(F.substring(c, 1, 19), "T", " ")
    return c.rlike(DATETIME_PREFIX) & head.try_cast("timestamp_ntz").isNotNull()


def conversion_errors(staged: dict[str, DataFrame]) -> DataFrame:
    """Values per cast that are neither null nor '' and fail it."""
    parts = []
    for table, column, target, strip in ENRICHMENT_CASTS:
        c = F.col(column).cast("string")
        if strip:
            c = F.translate(c, "'", "")
        bad = c.isNotNull() & (c != "") & ~F.coalesce(cast_ok(c, target), F.lit(False))
        parts.append(staged[table].agg(F.count_if(bad).alias("failures"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             F.lit(target).alias("target_type"), "failures"))
    return _union(parts)


INT64_TEXT = r"^-?[0-9]{1,18}$"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def infer_column_types(table_name: str, df: DataFrame) -> DataFrame:
    """Narrowest type of each string column from its non-empty values, with the
    greatest length and whether all values have one length. One aggregate."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, name in enumerate(cols):
        c = F.col(name)
        v = F.when(c.isNotNull() & (c != ""), c)
        aggs += [F.count(v).alias(f"n{i}"),
                 F.bool_and(F.when(v.isNotNull(), v.rlike(INT64_TEXT))).alias(f"i{i}"),
                 F.bool_and(F.when(v.isNotNull(), v.rlike(DATETIME_TEXT) & v.try_cast("timestamp_ntz").isNotNull()))
                 .alias(f"t{i}"),
                 F.bool_and(F.when(v.isNotNull(), v.rlike(DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()))
                 .alias(f"d{i}"),
                 F.max(F.length(v)).alias(f"mx{i}"), F.min(F.length(v)).alias(f"mn{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, name in enumerate(cols):
        has = F.col(f"n{i}") > 0
        typ = (F.when(~has, "String").when(F.col(f"i{i}"), "Int64").when(F.col(f"t{i}"), "DateTime")
               .when(F.col(f"d{i}"), "Date").otherwise("String"))
        rows.append(F.struct(F.lit(name).alias("column_name"), typ.alias("inferred_type"),
                             F.coalesce(F.col(f"mx{i}"), F.lit(0)).cast("int").alias("max_len"),
                             (has & (F.col(f"mx{i}") == F.col(f"mn{i}"))).alias("fixed_width")))
    return (one.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.lit(table_name).alias("table_name"), "r.*"))


TYPE_NAMES = {"Int64": "bigint", "DateTime": "timestamp_ntz", "Date": "date", "String": "string"}


def apply_inferred_types(df: DataFrame, inferred: dict[str, str]) -> DataFrame:
    """Cast columns to their inferred types; a bad value becomes null."""
    cols = []
    for f in df.schema.fields:
        t = inferred.get(f.name)
        cols.append(F.col(f.name).try_cast(TYPE_NAMES[t]).alias(f.name) if t and t != "String" else F.col(f.name))
    return df.select(*cols)
