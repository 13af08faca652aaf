"""A fixed-size bitmap of 64-bit keys, built by Spark and probed inside tasks.

The bitmap has a size chosen by the caller, whatever the number of keys, so
it is safe to send to every task. It only saves work: keys that are in the set
always pass, others pass by chance, and an exact join decides afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_bitmap(keys: DataFrame, column: str, log2_bits: int = 24) -> np.ndarray:
    """Bits of the low ``log2_bits`` bits of every key; null keys are left out.

    The driver receives at most one row for every 64 bits.
    """
    slot = F.col(column).bitwiseAND((1 << log2_bits) - 1)
    words = (keys.where(F.col(column).isNotNull()).select(slot.alias("slot"))
             .selectExpr("shiftright(slot, 6) AS word", "shiftleft(1L, int(slot & 63)) AS bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (log2_bits - 6), np.int64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the set."""
    slot = keys & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
