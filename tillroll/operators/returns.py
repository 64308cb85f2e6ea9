"""Which purchases each cancellation undoes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import CANCELLATION_PREFIX


def cancellation_matches(raw: DataFrame) -> DataFrame:
    """Units of each cancellation by the purchase they come from, oldest purchase first.

    Takes raw transactions; lines without an invoice, product, quantity or customer are left out. A customer's lines
    of one product on one invoice are one entry. Cancellations are served by date and then by invoice number, each from
    purchases no later than itself, as far as earlier ones left any; units that find none have a null purchase.

    Purchases are always used up from the oldest on, so the units taken so far are a point on the line of all units
    bought. A cancellation moves that point on by its units, but not past what had been bought by then. Both
    kinds of entries thus cover stretches of one line, and a single pass over their ends pairs them.
    """
    entry = ["customer_id", "stock_code", "invoice_no"]
    cancelled = F.col("invoice_no").startswith(CANCELLATION_PREFIX)
    lines = raw.where((F.col("invoice_no") != "") & (F.col("stock_code") != "") & (F.col("customer_id") != "")
                      & ((cancelled & (F.col("quantity") < 0)) | (~cancelled & (F.col("quantity") > 0))))
    entries = lines.groupBy(*entry).agg(F.sum(F.abs(F.col("quantity").cast("long"))).alias("units"),
                                        F.min("invoice_date").alias("at")).withColumn("back", cancelled)
    product = Window.partitionBy("customer_id", "stock_code")
    in_order = product.orderBy("at", "invoice_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bought = F.sum(F.when(~F.col("back"), F.col("units")).otherwise(0))
    asked = F.sum(F.when(F.col("back"), F.col("units")).otherwise(0))
    counted = (entries.withColumn("bought", bought.over(in_order)).withColumn("asked", asked.over(in_order))
               # Purchases of the same minute count whatever their number.
               .withColumn("by_then", bought.over(product.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))))
    # How far requests had outrun purchases at the worst moment so far: those units found nothing.
    short = F.max(F.when(F.col("back"), F.greatest(F.lit(0), F.col("asked") - F.col("by_then"))).otherwise(0)).over(in_order)
    placed = counted.withColumn("end", F.when(F.col("back"), F.col("asked") - short).otherwise(F.col("bought")))
    before = F.lag("end").over(Window.partitionBy("customer_id", "stock_code", "back").orderBy("at", "invoice_no"))
    stretches = placed.withColumn("start", F.coalesce(before, F.lit(0)))
    along = product.orderBy("start", "end", "back", "at", "invoice_no")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(kept):
        return F.last(F.when(kept, F.struct("invoice_no", "at", "end")), ignorenulls=True).over(so_far)

    taken = stretches.where("end > start")
    pieces = (taken.withColumn("sale", latest(~F.col("back"))).withColumn("undone", latest(F.col("back")))
              .withColumn("next", F.lead("start").over(along))
              .withColumn("units", F.least("sale.end", "undone.end", F.coalesce("next", "sale.end")) - F.col("start"))
              .where("undone is not null and units > 0"))
    matched = pieces.select("customer_id", "stock_code", F.col("undone.invoice_no").alias("cancellation_no"),
                            F.col("undone.at").alias("cancelled_at"), F.col("sale.invoice_no").alias("purchase_no"),
                            F.col("sale.at").alias("purchased_at"), "units")
    missing = F.col("units") - (F.col("end") - F.col("start"))
    unmatched = stretches.where(F.col("back") & (missing > 0)).select(
        "customer_id", "stock_code", "invoice_no", "at", F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz"), missing)
    return matched.union(unmatched)
