"""Writers: full-refresh tables, sorted CSV reports and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import TABLE_COMMENTS, TABLE_SCHEMAS


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Full refresh of a Parquet table (old files replaced); returns the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _store_csv(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.option("header", True).csv(path).count()


def write_csv(df: DataFrame, path: str, order_by: Sequence) -> int:
    """A small report as one sorted CSV file with a header and no index column; returns the data rows written."""
    return _store_csv(df.orderBy(*order_by).coalesce(1), path)


def write_numbered_csv(df: DataFrame, path: str, number: str = "report_row", rows_per_file: int = 1_000_000) -> int:
    """Rows numbered 1..n as CSV files in that order; returns the data rows written.

    Every file but the last holds ``rows_per_file`` rows, so a rerun writes
    identical files. The number itself is left out.
    """
    last = df.agg(F.max(number)).first()[0] or 0
    file = F.floor((F.col(number) - 1) / rows_per_file).cast("int")
    return _store_csv(df.repartitionById(max(1, -(-last // rows_per_file)), file).sortWithinPartitions(number)
                      .drop(number), path)


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Drop and recreate the four typed tables (Parquet, external, with comments).

    Re-running is safe: existing definitions are dropped first, and the data
    folders live under ``location``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}/{database}.db'")
    made = []
    for name, schema in TABLE_SCHEMAS.items():
        full = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        comment = TABLE_COMMENTS[name].replace("'", "")
        spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet COMMENT '{comment}' "
                  f"LOCATION '{location.rstrip('/')}/{name}'")
        made.append(full)
    return made


def refresh_table(df: DataFrame, table: str) -> DataFrame:
    """Truncate and refill a catalog table, casting to its declared column types."""
    spark = df.sparkSession
    target = spark.table(table)
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    typed.write.insertInto(table, overwrite=True)
    return spark.table(table)
