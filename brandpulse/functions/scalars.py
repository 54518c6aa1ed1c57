"""Scalar Column helpers: falsy fallbacks, count parsing, ID and date conversion.

All helpers return Spark Column expressions, so they run inside whole-stage
code generation and never call back into Python. Casts use the ``try_`` forms,
so a bad value becomes null instead of failing a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional '-', digits, optional '.' and more digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
# An optional '-' followed by digits only.
INTEGER_TEXT = r"^-?[0-9]+$"
# 'yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd HH:mm:ss' at the start of a text.
DATETIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The local load-time form written by comment backfills.
LOCAL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Zone offset of the local load-time form.
LOCAL_OFFSET = "+05:00"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """The key exists with a non-null value."""
    return col_(c).isNotNull()


def nonempty(c: Column | str) -> Column:
    """Null and '' both count as missing."""
    c = col_(c)
    return F.when(c.isNotNull() & (c != ""), c)


def first_nonempty(*cols: Column | str, default: Column | str | None = None) -> Column:
    """Python's ``a or b or default`` over text: skips null and ''."""
    parts = [nonempty(c) for c in cols]
    if default is not None:
        parts.append(F.lit(default) if isinstance(default, str) else default)
    return F.coalesce(*parts)


def or_default(c: Column | str, default: str = "") -> Column:
    """``get(key, default)``: the default only when the value is absent."""
    return F.coalesce(col_(c), F.lit(default))


def parse_count(c: Column | str) -> Column:
    """A count given as a JSON number or a decimal string, rounded half away from
    zero to bigint; anything else (null, ' 7 ', '1.2K', 'n/a') gives null."""
    c = col_(c)
    number = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(38,18)"))
    return F.round(number, 0).try_cast("bigint")


def count_or_zero(c: Column | str) -> Column:
    """``parse_count`` with 0 for anything unparsable or missing."""
    return F.coalesce(parse_count(c), F.lit(0).cast("bigint"))


def first_nonzero_count(*cols: Column | str) -> Column:
    """Python's ``a or b or 0`` over counts: the first parsed value that is not 0."""
    parsed = [parse_count(c) for c in cols]
    return F.coalesce(*[F.when(p != 0, p) for p in parsed], F.lit(0).cast("bigint"))


def clean_likes(c: Column | str) -> Column:
    """Stored like counts to int: a plain decimal number (spaces around ignored)
    rounded half away from zero, anything else or null 0."""
    return F.coalesce(parse_count(F.trim(col_(c))).try_cast("int"), F.lit(0))


def exact_bigint(c: Column | str) -> Column:
    """Text to bigint when it is an optional '-' and digits within 64 bits.

    Never goes through a double, so 19-digit IDs stay exact.
    """
    c = col_(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def id_bigint(c: Column | str) -> Column:
    """``exact_bigint`` for IDs, which have digits only and no sign."""
    c = col_(c)
    return F.when(~c.startswith("-"), exact_bigint(c))


def strip_point_zero(c: Column | str) -> Column:
    """Drop one trailing '.0' (IDs that went through a spreadsheet number)."""
    return F.regexp_replace(col_(c), r"\.0$", "")


def cut(c: Column | str, n: int) -> Column:
    """The first ``n`` code points."""
    return F.substring(col_(c), 1, n)


def date_key(c: Column | str) -> Column:
    """Calendar key yyyyMMdd from the first 10 characters; null when they are not
    a valid 'yyyy-MM-dd' date. No zone shift."""
    c = col_(c)
    d = F.when(c.rlike(DATE_PREFIX), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def local_ts(c: Column | str) -> Column:
    """Whole-second wall-clock time from the first 19 characters
    ('yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd HH:mm:ss'); fraction and zone ignored."""
    c = col_(c)
    head = F.regexp_replace(F.substring(c, 1, 19), "T", " ")
    return F.when(c.rlike(DATETIME_PREFIX), head.try_cast("timestamp_ntz"))


def load_instant(c: Column | str) -> Column:
    """A stored load time as an instant: offset forms as written, the local form
    'yyyy-MM-dd HH:mm:ss' read at the backfill's local offset."""
    c = col_(c)
    local = F.concat(F.regexp_replace(c, " ", "T"), F.lit(LOCAL_OFFSET))
    return F.when(c.rlike(LOCAL_DATETIME), local.try_cast("timestamp")).otherwise(
        c.try_cast("timestamp"))


def utc_text(ts: Column | str) -> Column:
    """A timestamp as the loaders' load-time text, e.g. 2026-05-13T16:18:47.802430+00:00."""
    wall = F.to_utc_timestamp(col_(ts), F.current_timezone())
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def local_text(ts: Column | str) -> Column:
    """A timestamp as UTC wall clock 'yyyy-MM-dd HH:mm:ss'."""
    wall = F.to_utc_timestamp(col_(ts), F.current_timezone())
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")


def join_list(c: Column | str, sep: str = ", ") -> Column:
    """``sep.join(list)``; '' when the list is missing or empty."""
    return F.coalesce(F.array_join(col_(c), sep), F.lit(""))


def list_size(c: Column | str) -> Column:
    """``len(list)``; 0 when missing."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("bigint")


def first_element(c: Column | str) -> Column:
    """First element or ''."""
    return F.coalesce(F.try_element_at(col_(c), F.lit(1)), F.lit(""))


def json_true(c: Column | str) -> Column:
    """A JSON boolean read as text; false when missing."""
    return F.coalesce(F.lower(F.trim(col_(c))) == "true", F.lit(False))
