"""Fixed-size bitmaps of hashed keys, small enough to hand to every task.

A bitmap says for a key either "surely absent" or "maybe present".  Its size is a
constant, so it can be broadcast whatever the number of keys; with very many keys it
lets more rows through, and the exact join that follows drops them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap (2 MB).
BITS = 1 << 24


def build(keys: DataFrame, column: str) -> np.ndarray:
    """Bitmap of a column of well-mixed 64-bit hashes: one flag per slot, packed by Spark into words."""
    slot = F.col(column).bitwiseAND(F.lit(BITS - 1))
    words = (
        keys.where(F.col(column).isNotNull())
        .select(F.shiftright(slot, 5).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(31)).cast("int")).alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    packed = np.zeros(BITS // 32, np.uint32)
    packed[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return packed


def maybe(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for hashes that may be in the bitmap."""
    slot = hashes.astype(np.uint64) & np.uint64(32 * len(bitmap) - 1)
    return (bitmap[(slot >> np.uint64(5)).astype(np.int64)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
