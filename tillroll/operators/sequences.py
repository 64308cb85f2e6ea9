"""Orders in which customers buy products over time."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint


def next_purchases(cleaned: DataFrame, least_customers: int = 5, least_pct: float = 5.0) -> DataFrame:
    """Products bought one after the other, each on a later day, by enough customers; a product may return.

    ``earlier, next_product, customers, customer_pct, follow_pct``: follow_pct is the share of those who bought the earlier
    products in order that went on to the next one.

    Patterns grow by one product at a time. For each customer only the first day on which a pattern is complete is kept, as
    whatever follows any later completion follows that one too. A longer pattern is tried only if both the patterns without its first and
    without its last product are frequent, and only for customers who got as far.
    """
    bought = (cleaned.where(F.col("stock_code").isNotNull()).groupBy("customer_id", F.col("stock_code").alias("next_product"))
              .agg(F.collect_set("invoice_date").alias("days")))
    bought = reliable_checkpoint(bought)
    everyone = bought.select("customer_id").distinct().count()
    enough = max(least_customers, math.ceil(least_pct * everyone / 100))
    customers = F.count(F.lit(1)).alias("customers")

    products = bought.groupBy("next_product").agg(customers).where(F.col("customers") >= enough)
    bought = reliable_checkpoint(bought.join(products.select("next_product"), "next_product"))
    reached = bought.select("customer_id", F.array("next_product").alias("earlier"), F.array_min("days").alias("day"))
    frequent = products.select(F.array("next_product").alias("earlier"), F.col("customers").alias("before"))
    steps, found = reached.join(bought, "customer_id"), []
    while True:
        later = F.array_min(F.filter("days", lambda d: d > F.col("day")))
        followed = reliable_checkpoint(steps.select("customer_id", "earlier", "next_product", later.alias("day")).where("day is not null"))
        patterns = reliable_checkpoint(followed.groupBy("earlier", "next_product").agg(customers)
                                       .where(F.col("customers") >= enough).join(frequent, "earlier"))
        found.append(patterns)
        if patterns.isEmpty():
            break
        whole = F.concat("earlier", F.array("next_product"))
        reached = (followed.join(patterns.select("earlier", "next_product"), ["earlier", "next_product"])
                   .select("customer_id", whole.alias("earlier"), "day"))
        frequent = patterns.select(whole.alias("earlier"), F.col("customers").alias("before"))
        # Two patterns that overlap in all but one product at either end make a longer one.
        longer = (frequent.select("earlier", F.slice("earlier", 2, F.size("earlier") - 1).alias("overlap"))
                  .join(patterns.select(F.col("earlier").alias("overlap"), "next_product"), "overlap").drop("overlap"))
        steps = reached.join(longer, "earlier").join(bought, ["customer_id", "next_product"])
    return reduce(DataFrame.union, found).select(
        "earlier", "next_product", "customers", (100 * F.col("customers") / everyone).alias("customer_pct"),
        (100 * F.col("customers") / F.col("before")).alias("follow_pct"))
