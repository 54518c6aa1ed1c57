"""Landed item tables: declared JSON schemas, parsing and quarantine.

Every scalar of an item is declared as text: ``from_json`` reads a JSON number
into a text field exactly, while a digit string in a numeric field would turn
into null. Counts, IDs and times are cast later by the flatteners. An item parses
when its text is one complete JSON object; everything else goes to a reject
table with its raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.session import new_run_dir
from brandpulse.sources.tables import read_table

S = T.StringType()


def _fields(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names]


FB_POST_SCHEMA = T.StructType(_fields(
    "postId", "id", "url", "time", "timestamp", "text", "likes", "shares", "comments"))

FB_COMMENT_SCHEMA = T.StructType(_fields(
    "commentId", "id", "profileName", "author", "date", "timestamp", "text",
    "likesCount", "likes", "facebookUrl"))

IG_OWNER_SCHEMA = T.StructType(_fields(
    "id", "username", "full_name", "fbid_v2", "profile_pic_url", "is_verified", "is_private"))

IG_COMMENT_SCHEMA = T.StructType(_fields(
    "id", "text", "commentUrl", "likesCount", "repliesCount", "timestamp",
    "ownerUsername", "ownerId", "ownerProfilePicUrl") + [T.StructField("owner", IG_OWNER_SCHEMA)])

IG_POST_SCHEMA = T.StructType(
    _fields("id", "url", "shortCode", "type", "caption")
    + [T.StructField("hashtags", T.ArrayType(S)), T.StructField("mentions", T.ArrayType(S))]
    + _fields("timestamp", "likesCount", "commentsCount", "ownerFullName", "ownerUsername", "ownerId")
    + [T.StructField("images", T.ArrayType(S)), T.StructField("childPosts", T.ArrayType(S))]
    + _fields("isCommentsDisabled", "firstComment")
    + [T.StructField("latestComments", T.ArrayType(IG_COMMENT_SCHEMA))])

# kind -> (landed table, item schema)
KINDS = {
    "fb_post": ("fb_post_items", FB_POST_SCHEMA),
    "ig_post": ("ig_post_items", IG_POST_SCHEMA),
    "fb_comment": ("fb_comment_items", FB_COMMENT_SCHEMA),
}


#: Single quotes and NaN are no JSON. With an option set, Catalyst keeps one parse for all fields instead of one for each.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_complete_object(item: Column) -> Column:
    """Whether the item's text is exactly one JSON object.

    ``from_json`` stops at the end of the first value and ignores what follows. Inside an
    array with one more element, anything after the object either breaks the array or
    changes its length.
    """
    wrapped = F.from_json(F.concat(F.lit("["), item, F.lit(",0]")), "array<string>", STRICT)
    return F.coalesce(item.rlike(r"^[ \t\r\n]*\{") & (F.size(wrapped) == 2), F.lit(False))


def _loose(dtype: T.DataType) -> T.DataType:
    """``dtype`` with each field as text, so that no value can fail the row."""
    return T.StructType([T.StructField(f.name, S) for f in dtype.fields]) if isinstance(dtype, T.StructType) else S


def parse_loosely(text: Column, dtype: T.DataType) -> Column:
    """JSON text as ``dtype``, where a list or an object that is something else becomes null
    by itself and leaves the values around it as they are."""
    if isinstance(dtype, T.ArrayType):
        elements = F.from_json(text, T.ArrayType(S), STRICT)
        return elements if dtype.elementType == S else F.transform(
            elements, lambda e: parse_loosely(e, dtype.elementType))
    if isinstance(dtype, T.StructType):
        whole = F.from_json(text, _loose(dtype), STRICT)
        if all(f.dataType == S for f in dtype.fields):
            return whole
        return F.struct(*[parse_loosely(whole[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return text


def with_parsed(items: DataFrame, schema: T.StructType, item_col: str = "item") -> DataFrame:
    """Adds ``parsed`` and ``j``, the item's fields. Only parsed items have meaningful fields."""
    return (items.withColumn("parsed", is_complete_object(F.col(item_col)))
            .withColumn("j", parse_loosely(F.col(item_col), schema)))


def parsed_items(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Rows of one landed table that parse, with the item struct as ``j``."""
    table, schema = KINDS[kind]
    return with_parsed(read_table(spark, base_dir, table), schema).where("parsed")


def all_items(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Every row of one landed table with ``parsed`` and ``j``."""
    table, schema = KINDS[kind]
    return with_parsed(read_table(spark, base_dir, table), schema)


def parse_chosen(items: DataFrame, kind: str) -> DataFrame:
    """Those of the given rows of a landed table that parse, with the item struct as ``j``.

    The rows are written out first. Otherwise Spark would move the test for complete objects
    before the joins that chose them, and parse every landed item each time they are used."""
    path = new_run_dir(items.sparkSession, "chosen_items")
    items.write.parquet(path)
    return with_parsed(items.sparkSession.read.schema(items.schema).parquet(path), KINDS[kind][1]).where("parsed")


def land_items(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write, per kind, the typed item table and the reject table of items that
    do not parse (with their raw text). Returns the written paths.

    Each table is written straight from the landed one: parsed items held in between
    would be many times larger than the files that a task reads."""
    paths = {}
    for kind, (table, schema) in KINDS.items():
        df = with_parsed(read_table(spark, base_dir, table), schema)
        envelope = [c for c in df.columns if c not in ("item", "j", "parsed")]
        typed = df.where("parsed").select(*envelope, "j")
        rejects = df.where(~F.col("parsed")).select(*envelope, F.col("item").alias("raw_item"))
        typed.write.mode("overwrite").parquet(f"{out_dir}/typed/{kind}")
        rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/{kind}")
        paths[kind] = f"{out_dir}/typed/{kind}"
        paths[f"{kind}_rejects"] = f"{out_dir}/rejects/{kind}"
    return paths
