"""A filter of fixed size that tells tasks which hashed keys may occur in another table.

It is one bitmap, so its size never depends on the number of keys; with more keys it lets
more foreign keys through, and the join that follows removes those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**24 bits: 2 MB for each task, and under 1% of foreign keys pass up to 160,000 keys.
FILTER_BITS = 24


def _slot(key: Column, bits: int) -> Column:
    return F.shiftright(key, 6).bitwiseAND(F.lit((1 << (bits - 6)) - 1))


def _bitmap(keys: DataFrame, bits: int) -> DataFrame:
    """[slot, word] of the long column ``key``: at most ``2**(bits - 6)`` rows."""
    return keys.groupBy(_slot(F.col("key"), bits).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, int(key & 63))")).alias("word"))


def build_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The bitmap of the long column ``key`` as an array, for functions inside Arrow batches."""
    words = _bitmap(keys, bits).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["slot"].to_numpy()] = words["word"].to_numpy().view(np.uint64)
    return table


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for each uint64 key whose bit is set."""
    slots = (keys >> np.uint64(6)) & np.uint64(len(table) - 1)
    return (table[slots] >> (keys & np.uint64(63))) & np.uint64(1) == 1


def keep_possible(df: DataFrame, keys: DataFrame, column: str, bits: int = FILTER_BITS) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in ``keys``, without a shuffle of ``df``.

    The broadcast bitmap has at most ``2**(bits - 6)`` rows, whatever the size of ``keys``.
    """
    words = F.broadcast(_bitmap(keys.select(F.xxhash64(column).alias("key")), bits))
    key = F.xxhash64(column)
    hit = F.expr(f"shiftright(word, int(xxhash64(`{column}`) & 63)) & 1") == 1
    return df.join(words, _slot(key, bits) == words["slot"]).where(hit).select(*df.columns)
