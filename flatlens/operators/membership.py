"""Dropping rows that a later join would drop, before they are shuffled.

The hashes of the wanted keys are set as bits of a bitmap of fixed size, which every task
gets.  A row whose bit isn't set has no wanted key.  A few others pass too, the more the
fuller the bitmap is, so the exact join must still follow.  It pays where rows are wide and
most of them aren't wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB at most, however many keys there are


def _bit(key: Column) -> Column:
    return F.pmod(key, F.lit(BITS))


def likely_among(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """All ``rows`` whose ``key`` is among the keys of ``wanted``, and few others; keys are hashes (BIGINT)."""
    bit = _bit(wanted_key)
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    marked = rows.withColumns({"_bucket": F.bitmap_bucket_number(_bit(key)), "_at": F.bitmap_bit_position(_bit(key))})
    byte = F.expr("CAST(conv(hex(substring(_bits, CAST(_at DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, CAST(_at % 8 AS INT))")) != 0
    return marked.join(F.broadcast(bitmaps), "_bucket").where(is_set).select(*rows.columns)
