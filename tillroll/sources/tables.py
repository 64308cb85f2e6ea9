"""Reading the landed tables and the rule tables.

Rule tables are configuration that people maintain by hand; their rows become
literals of the cleaning and scoring expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.cleaning import coerce_types, rename_by_position

# What an empty unquoted field is read as before it becomes null; no export holds this character.
MISSING = "\x00"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Scan a stored Parquet table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed invoice lines with their declared schema (no inference).

    Scan parallelism follows the stored files and row groups; a large table
    arrives as many of them, so no repartition is added here.
    """
    return spark.read.schema(schemas.INVOICE_LINES).parquet(table_path(data_dir, "invoice_lines"))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.WORKBOOKS).parquet(table_path(data_dir, "workbooks"))


def excluded_codes_from(df: DataFrame) -> list[str]:
    """Non-product stock codes dropped by cleaning, exact and case-sensitive."""
    rows = df.select("stock_code").where(F.col("stock_code").isNotNull()).distinct().collect()
    return sorted(r.stock_code for r in rows)


def read_excluded_codes(spark: SparkSession, data_dir: str) -> list[str]:
    return excluded_codes_from(read_table(spark, data_dir, "excluded_codes"))


def segment_rules_from(df: DataFrame) -> list[tuple[str, int, int]]:
    """(segment, position, min_total) rows ordered by report position."""
    rows = df.select("segment", "position", "min_total").collect()
    return sorted(((r.segment, int(r.position), int(r.min_total)) for r in rows), key=lambda r: r[1])


def read_segment_rules(spark: SparkSession, data_dir: str) -> list[tuple[str, int, int]]:
    return segment_rules_from(read_table(spark, data_dir, "segment_rules"))


def read_export_csv(spark: SparkSession, path: str, with_source: bool = False) -> DataFrame:
    """Lines from delimited exports with a header row: columns mapped by position, then typed.

    Texts come back as they were written: quoted ones may hold delimiters, doubled quotes and line breaks, white space
    stays, and a quoted empty text is told from a missing value. Every column is read as text first (no schema
    inference); see :func:`tillroll.operators.cleaning.coerce_types` for the typing rules. ``with_source`` adds
    ``source_file``: the value of a folder named ``source_file=...``, else the file's path. A file whose texts may hold
    line breaks can't be split, so one task reads it, as a stream.
    """
    names = [f"c{i}" for i in range(len(schemas.RAW_COLUMNS))]
    text = (spark.read.schema(", ".join(f"{c} string" for c in [*names, "source_file"]))
            .option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", MISSING).csv(path))
    text = text.withColumn("source_file", F.coalesce("source_file", F.col("_metadata.file_path")))
    keep = ["source_file"] if with_source else []
    return coerce_types(rename_by_position(text, keep), keep)
