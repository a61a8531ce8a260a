"""Sets of hashes as bit arrays, small enough to send to all tasks.

A value that was put in is always found; others may be found too, more often the
fuller the array. Use them to leave out work, never to decide a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27


def bits_for(count: int) -> int:
    """The size, as a power of two, at which few other values are found too.
    At most 128 MB, so that the driver and every task can hold it."""
    return min(max(FILTER_BITS, (16 * count).bit_length()), 30)


def bit_array(values: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """An array of ``2**size`` bits with one set for each of the long ``value``."""
    bit = F.col("value").bitwiseAND(F.lit((1 << size) - 1))
    rows = (values.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(1 << (size - 6), dtype="i8")
    out[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return out


def among(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each value has its bit set. True for all that were put in."""
    bit = values.view("i8") & (64 * len(bits) - 1)
    return bits[bit >> 6] >> (bit & 63) & 1 == 1
