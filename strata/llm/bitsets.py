"""Sets of 64-bit hashes as bit sets of one fixed size, small enough to give to every task.

A value that was put in is always found. Others are found by chance, the more
often the fuller the set, so an exact step has to follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB, whatever the number of values.
BITS = 26


def bit_set(values: DataFrame, column: str) -> np.ndarray:
    """The lowest ``BITS`` bits of all values as places in a bit set, put together by Spark in words of 32 bits."""
    place = F.col(column).bitwiseAND(2**BITS - 1)
    parts = (
        values.groupBy(F.shiftright(place, 5).alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast((`{column}` & {2**BITS - 1}) % 32 AS INT))")).alias("bits"))
        .toPandas()
    )
    words = np.zeros(2**BITS // 32, np.uint32)
    words[parts["word"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64).astype(np.uint32)
    return words


def among(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether each (unsigned) value may be in the set."""
    place = values & np.uint64(2**BITS - 1)
    return (words[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
