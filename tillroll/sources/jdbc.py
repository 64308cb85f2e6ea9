"""Database tables over JDBC: partitioned reads and batched full-refresh writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, partitions: int | None = None) -> DataFrame:
    """Read a database table; with ``partition_column`` (numeric, date or timestamp) in parallel ranges.

    The range bounds are read from the table itself, so every row lands in
    exactly one of ``partitions`` range queries.
    """
    props = dict(properties or {})
    if not partition_column:
        return spark.read.jdbc(url, table, properties=props)
    bounds = (spark.read.jdbc(url, table, properties=props)
              .agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")).first())
    if bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds.lo, upperBound=bounds.hi,
                           numPartitions=n, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Full refresh of a database table: truncate (keeping its definition) and insert in batches."""
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))
