"""Bloom filters as bitmaps, made and read by built-in functions.

A filter tells for certain that a key is not in a table, from one bit per key, so that rows without
a partner need no shuffle. Its size is bounded; a fuller filter only lets more rows through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per key, and the limits of a filter's size (8 KB to 128 MB when broadcast).
BITS_PER_KEY, MIN_BITS, MAX_BITS = 16, 1 << 16, 1 << 30


def filter_bits(keys: int) -> int:
    """A filter's size for so many keys."""
    return min(MAX_BITS, max(MIN_BITS, 1 << (BITS_PER_KEY * keys).bit_length()))


def slot_of(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits))


def bitmaps(slots: DataFrame) -> DataFrame:
    """The filter with the bits in column ``slot`` set, as bitmaps of 32,768 bits each."""
    number = F.col("slot") + 1
    return slots.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bitmap"))


def to_bytes(maps: DataFrame, bits: int) -> bytes:
    """A whole filter for tasks that read it in numpy: bit ``n % 8`` of byte ``n // 8`` is slot n."""
    whole = bytearray(bits // 8)
    for row in maps.toLocalIterator():
        whole[(row.bucket - 1) * 4096:row.bucket * 4096] = row.bitmap
    return bytes(whole)


def flag_possible(rows: DataFrame, key: Column, maps: DataFrame, bits: int) -> DataFrame:
    """``rows`` with column ``possible``: false only where the filter does not have the key."""
    position = F.bitmap_bit_position(slot_of(key, bits) + 1)
    byte = F.conv(F.hex(F.substring("bitmap", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.pow(F.lit(2), position % 8).cast("int")
    return (rows.withColumn("bucket", F.bitmap_bucket_number(slot_of(key, bits) + 1))
            .join(F.broadcast(maps), "bucket", "left")
            .withColumn("possible", F.coalesce(byte.bitwiseAND(bit) > 0, F.lit(False))).drop("bucket", "bitmap"))
