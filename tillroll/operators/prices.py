"""List prices of products over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_history(cleaned: DataFrame) -> DataFrame:
    """Each product's periods of one list price, with the lines sold below and above it and the discount given.

    The list price of a month is the price on most of the product's lines, the highest of several. A period lasts until
    the first month with another list price, months without sales included; the last one has no end.

    Lines are counted once by product, month and price; all else works on these counts.
    """
    counts = (cleaned.where(F.col("stock_code").isNotNull())
              .groupBy("stock_code", F.trunc("invoice_date", "month").alias("month"), "unit_price")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
    month, by_month = Window.partitionBy("stock_code", "month"), Window.partitionBy("stock_code").orderBy("month")
    listed = counts.withColumn("list_price", F.max(F.struct("lines", "unit_price")).over(month)["unit_price"])
    # A product has few months and prices, so its rows fit a task.
    months = listed.groupBy("stock_code", "month", "list_price").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("unit_price") < F.col("list_price"), F.col("lines")).otherwise(0)).alias("below_list"),
        F.sum(F.when(F.col("unit_price") > F.col("list_price"), F.col("lines")).otherwise(0)).alias("above_list"),
        F.sum(F.greatest(F.col("list_price") - F.col("unit_price"), F.lit(0)) * F.col("units")).alias("discount"))
    changed = F.coalesce(F.lag("list_price").over(by_month) != F.col("list_price"), F.lit(True))
    periods = (months.withColumn("changed", changed)
               .withColumn("valid_from", F.last(F.when(F.col("changed"), F.col("month")), ignorenulls=True).over(by_month))
               .groupBy("stock_code", "valid_from", "list_price")
               .agg(*[F.sum(c).alias(c) for c in ("lines", "below_list", "above_list", "discount")]))
    following = F.lead("valid_from").over(Window.partitionBy("stock_code").orderBy("valid_from"))
    return periods.select("stock_code", "valid_from", F.date_sub(following, 1).alias("valid_to"), "list_price", "lines",
                          "below_list", "above_list", F.col("discount").cast("decimal(18,2)").alias("discount"))
