"""A fixed-size filter over 64-bit hashes.

Finding what occurs twice in a corpus means shuffling every candidate by its hash. The
filter lets a second scan leave out nearly everything that cannot match. It may let other
hashes through, never the reverse, so what follows it gives the same result with or without
it. Its size is set by BITS, not by the data: as more hashes enter, it only filters less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

#: 2 to this power bits: 8 MB.
BITS = 26


class HashFilter:
    """Says which hashes may be among those it was made from."""

    def __init__(self, hashes: DataFrame, column: str):
        """One row per 64 bits that are in use leaves the executors."""
        place = F.shiftrightunsigned(column, 64 - BITS)
        bit: Column = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
        rows = hashes.groupBy((place / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
        words = np.zeros(1 << (BITS - 6), np.uint64)
        found = rows.toArrow()
        words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        self.words = hashes.sparkSession.sparkContext.broadcast(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.view(np.uint64) >> np.uint64(64 - BITS)
        word = self.words.value[(place >> np.uint64(6)).astype(np.int64)]
        return (word >> (place & np.uint64(63))) & np.uint64(1) == 1
