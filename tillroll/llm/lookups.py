"""Joins of a large table with one row per key that hold up whatever the keys' shares and number."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import join_splitting_hot_keys

BROADCAST_ROWS = 10_000
BITS = 26  # a bitmap of 8 MB


def _few(lookup: DataFrame) -> bool:
    return len(lookup.limit(BROADCAST_ROWS + 1).select(F.lit(1)).collect()) <= BROADCAST_ROWS


def attach(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``rows`` with the columns of ``lookup``, which has one short row for each non-null ``key``.

    Up to ``BROADCAST_ROWS`` keys are counted and broadcast. Beyond that both sides are shuffled, and keys with many
    rows are split by a hash of ``spread_by``. Both tables are read more than once, so they should be stored.
    """
    if _few(lookup):
        return rows.join(F.broadcast(lookup), key, "left")
    return join_splitting_hot_keys(rows, lookup, key, rows.groupBy(key).agg(F.count("*").alias("_rows")), [spread_by])


def pick(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """The rows of ``rows`` whose key is in ``lookup``, with its columns; see :func:`attach`.

    Nearly all other rows are dropped where they are read, so that only what is picked gets shuffled.
    """
    if _few(lookup):
        return rows.join(F.broadcast(lookup), key)
    keys = bitmap_of(lookup.select(F.xxhash64(key).alias("hash")))

    @F.pandas_udf("boolean")
    def listed(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(hashes.to_numpy().view(np.uint64), keys.value))

    found = "_found"
    return (attach(rows.where(listed(F.xxhash64(key))), lookup.withColumn(found, F.lit(True)), key, spread_by)
            .where(found).drop(found))


def bitmap_of(hashes: DataFrame):
    """The first bits of the hashes as a bitmap, broadcast; its size doesn't depend on their number."""
    bit = F.shiftrightunsigned("hash", 64 - BITS) + 1
    rows = (hashes.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bitmap = np.zeros((1 << BITS) // 8, np.uint8)
    for row in rows:
        at = (row.bucket - 1) * len(row.bits)
        bitmap[at:at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which hashes may be among those of the bitmap; none of those is missed."""
    bit = hashes >> np.uint64(64 - BITS)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
