"""Sieves: fixed-size bitmaps that tell tasks which hashes may matter.

A sieve is built from a column of 64-bit hashes with Spark's own bitmap
aggregates and sent to every task.  Its size depends on ``bits`` alone, never
on the data.  A hash that was put in always passes; others pass now and then,
so whatever a sieve lets through is checked exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIEVE_BITS = 26  # 8 MB
_PAGE_BITS = 15  # positions in one of Spark's bitmaps


def build_sieve(hashes: DataFrame, bits: int = SIEVE_BITS) -> Broadcast:
    """Broadcast the bitmap of the only column of ``hashes`` (bigint)."""
    slot = F.shiftrightunsigned(F.col(f"`{hashes.columns[0]}`"), 64 - bits)
    pages = (
        hashes.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", _PAGE_BITS).alias("page"))
        .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND((1 << _PAGE_BITS) - 1)).alias("bitmap"))
    )
    sieve = np.zeros(1 << (bits - 3), np.uint8)
    width = 1 << (_PAGE_BITS - 3)
    # All bitmaps together are as large as the sieve, whatever the number of hashes.
    for page, bitmap in pages.filter("page is not null").collect():
        sieve[page * width : (page + 1) * width] = np.frombuffer(bitmap, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(sieve)


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may have been put into the sieve."""
    bits = (8 * len(sieve)).bit_length() - 1
    slot = hashes.view(np.uint64) >> np.uint64(64 - bits)
    return (sieve[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
