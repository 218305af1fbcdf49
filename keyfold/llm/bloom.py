"""Bloom filters as broadcast bitmaps, built and read with SQL functions only.

They keep rows that need no partner from being shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 16
# The filter is broadcast, so its size is bounded: 512 MB, reached at some 200 million
# hashes. Beyond that more rows are flagged than need be, but none fewer: with a
# billion hashes one in seven that occur once, with four billion three in four.
MAX_BITS = 1 << 32
_BUCKET_BITS = 1 << 15


def _positions(hash_col: Column, bits: int) -> tuple[Column, Column]:
    return F.pmod(hash_col, F.lit(bits)), F.pmod(F.xxhash64(hash_col), F.lit(bits))


def _is_set(bitmap: Column, at: Column) -> Column:
    position = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def flag(rows: DataFrame, name: str, hashes: DataFrame, repeated: bool = False) -> DataFrame:
    """Add a boolean: false only if the row's ``hash`` is not in ``hashes`` (with ``repeated``: not twice)."""
    bits = min(MAX_BITS, max(_BUCKET_BITS, 1 << (hashes.count() * BITS_PER_HASH).bit_length()))
    hits = hashes.select(F.explode(F.array_distinct(F.array(*_positions(F.col("hash"), bits)))).alias("at"))
    if repeated:
        hits = hits.groupBy("at").agg(F.count("*").alias("n")).where("n > 1")
    bitmaps = hits.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap"))
    found = []
    for i, at in enumerate(_positions(F.col("hash"), bits)):
        part = F.broadcast(bitmaps.select(F.col("bucket").alias(f"bucket{i}"), F.col("bitmap").alias(f"bitmap{i}")))
        rows = rows.join(part, F.bitmap_bucket_number(at) == F.col(f"bucket{i}"), "left")
        found.append(_is_set(F.col(f"bitmap{i}"), at))
    return rows.withColumn(name, found[0] & found[1]).drop("bucket0", "bitmap0", "bucket1", "bitmap1")
