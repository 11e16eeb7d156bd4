"""A Bloom filter of bounded size, built and tested with Spark's own functions.

The filter is a small table of bitmaps that is broadcast to the rows it tests.
It grows with the number of keys up to ``MAX_FILTER_BITS`` and no further: a
fuller filter lets more rows through by mistake but never misses a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflake.llm.frames import fresh

#: Bits per key in the filter, and its largest size in bits (64 MB).
BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 29
#: Bits in one bitmap of Spark's bitmap functions.
_BITMAP_BITS = 8 * 4096


def _slots(key: str, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(bits)) for seed in (1, 2)]


def filter_bits(total: int) -> int:
    """Size of the filter for ``total`` rows: a power of two within the bound."""
    bits = _BITMAP_BITS
    while bits < min(total * BITS_PER_ROW, MAX_FILTER_BITS):
        bits *= 2
    return bits


def hit_slots(keys: DataFrame, key: str, bits: int, hits: int = 1) -> DataFrame:
    """The filter: ``(bucket, bitmap)`` of the slots that ``keys`` hit at least ``hits`` times.

    Counts are combined before they are shuffled, so a key with a million rows
    sends one count per task.
    """
    slots = keys.select(F.explode(F.array(*_slots(key, bits))).alias("slot"))
    return (slots.groupBy("slot").count().where(F.col("count") >= hits)
            .groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bitmap")))


def flag_hits(rows: DataFrame, bitmaps: DataFrame, key: str, bits: int, flag: str) -> DataFrame:
    """Add ``flag``: false only where no key of the filter equals the row's ``key``."""
    slot, bucket, bitmap = (fresh(c, [*rows.columns, flag]) for c in ("slot", "bucket", "bitmap"))
    found = rows.withColumn(flag, F.lit(True))
    for probe in _slots(key, bits):
        position = F.expr(f"bitmap_bit_position(`{slot}`)")
        byte = F.conv(F.hex(F.substring(F.col(bitmap), F.floor(position / 8).cast("int") + 1,
                                        F.lit(1))), 16, 10).cast("int")
        is_set = F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1
        found = (found.withColumn(slot, probe)
                 .withColumn(bucket, F.expr(f"bitmap_bucket_number(`{slot}`)"))
                 .join(F.broadcast(bitmaps.toDF(bucket, bitmap)), bucket, "left")
                 .withColumn(flag, F.col(flag) & F.coalesce(is_set, F.lit(False)))
                 .drop(slot, bucket, bitmap))
    return found
