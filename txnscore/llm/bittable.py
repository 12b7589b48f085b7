"""A set of hashes as a bit table of fixed size, small enough to go to every task.

It may hold more than was put in, never less. So it can thin out rows before a shuffle,
whose join or count then decides exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25


def bit_table(hashes: DataFrame) -> np.ndarray:
    """The table of the 64-bit hashes in the only column of ``hashes``: 4 MB, however many they are."""
    bit = F.shiftrightunsigned("hash", 64 - BITS)
    rows = hashes.toDF("hash").select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at"))
    rows = rows.agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS int)))").alias("bits")).toPandas()
    table = np.zeros(1 << (BITS - 6), dtype=np.uint64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned ``hashes`` may be in ``table``."""
    bit = hashes >> np.uint64(64 - BITS)
    word = table[(bit >> np.uint64(6)).astype(np.int64)]
    return (word >> (bit & np.uint64(63)) & np.uint64(1)) == 1
