"""Joins that split hot keys.

When one key (a wholesale customer) holds a large share of the rows, a plain
shuffle join sends all of them to one task. Here only the keys holding more
than one task's share are split: their rows are spread over several salts and
the one lookup row of each such key is repeated once per salt. At most
``tasks`` keys can each hold more than ``1/tasks`` of the rows, so the list of
hot keys is bounded by the task count and safe to broadcast, and the lookup
side grows by at most about ``2 x tasks`` rows. There are at least as many tasks
as it takes for each to get a bounded number of rows, however large the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a task of the join gets on average at most, so that its sort fits in memory.
ROWS_PER_TASK = 1_000_000


def _total(rows_per_key: DataFrame) -> int:
    return rows_per_key.agg(F.sum("_rows").alias("t")).first().t or 0


def hot_keys(rows_per_key: DataFrame, key: str, tasks: int, total: int | None = None) -> DataFrame:
    """(key, _salts) for keys with more than one task's share of rows; ``rows_per_key`` is (key, _rows)."""
    total = _total(rows_per_key) if total is None else total
    share = max(1, total // max(1, tasks))
    return (rows_per_key.where(F.col("_rows") > share)
            .select(key, F.ceil(F.col("_rows") / F.lit(share)).cast("int").alias("_salts")))


def join_splitting_hot_keys(big: DataFrame, lookup: DataFrame, key: str, rows_per_key: DataFrame,
                            spread_by: Sequence[str], how: str = "left", tasks: int | None = None,
                            rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Join ``big`` to ``lookup`` (one row per key) on ``key``, splitting hot keys.

    ``rows_per_key`` holds (key, _rows), the number of ``big`` rows per key;
    ``spread_by`` are columns of ``big`` hashed to pick a hot row's salt.
    """
    usual = tasks or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = _total(rows_per_key)
    n = max(usual, -(-total // rows_per_task))
    hot = F.broadcast(hot_keys(rows_per_key, key, n, total))
    salt = F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col("_salts")).cast("int"))
    big_salted = big.join(hot, key, "left").withColumn("_salt", salt).drop("_salts")
    lookup_salted = (lookup.join(hot, key, "left")
                     .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                     .drop("_salts"))
    if n > usual:
        big_salted, lookup_salted = (df.repartition(n, key, "_salt") for df in (big_salted, lookup_salted))
    return big_salted.join(lookup_salted, [key, "_salt"], how).drop("_salt")
