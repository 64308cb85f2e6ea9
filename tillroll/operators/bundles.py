"""Products that sell together.

Products are numbered, so that a pair is one number. Each task lists and counts the pairs of its invoices; a pair
leaves it with its count, and not once for each invoice.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint

# Functions of this module run inside Python workers; ship them by value so that
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most pairs listed at once, and most different pairs that a task keeps before it passes them on.
PAIRS = 1 << 22
# Rows of a batch that a task returns.
ROWS = 1 << 16


def _listed(products: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """All pairs within each invoice, some at a time, as the lesser number times 2^32 plus the greater one."""
    products = products[np.lexsort((products, np.repeat(np.arange(len(sizes)), sizes)))]
    partners = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(products)) - 1
    upto = np.append(0, np.cumsum(partners))
    at = 0
    while at < len(products):
        end = max(at + 1, int(np.searchsorted(upto, upto[at] + PAIRS, side="right")) - 1)
        one = np.repeat(np.arange(at, end), partners[at:end])
        other = one + 1 + np.arange(len(one)) - (upto[one] - upto[at])
        yield products[one] << 32 | products[other]
        at = end


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different pair once, with the sum of its counts."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    return pairs[first], np.add.reduceat(times[order], first) if len(first) else times


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, invoices) for the pairs within the task's invoices, given as lists of different product numbers."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def passed_on(pairs: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(pairs), ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(pairs[i:i + ROWS]), pa.array(times[i:i + ROWS])], names=["pair", "invoices"])

    counted = nothing
    for batch in batches:
        lists = batch.column(0)
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        for found in _listed(lists.flatten().to_numpy(), sizes):
            counted = _summed(*map(np.append, counted, np.unique(found, return_counts=True)))
            if len(counted[0]) > PAIRS:
                yield from passed_on(*counted)
                counted = nothing
    yield from passed_on(*counted)


def product_bundles(cleaned: DataFrame) -> DataFrame:
    """Every pair of products that share an invoice, with how often they do and how strongly they attract.

    ``a_to_b_pct`` is the share of the first product's invoices that also hold
    the second; ``lift`` compares the pair with chance (above 1: together more
    often). An invoice's repeated lines count once.
    """
    items = reliable_checkpoint(cleaned.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
                                .select("invoice_no", "stock_code").distinct())
    held = reliable_checkpoint(items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).orderBy("stock_code"))
    # Numbers follow the order of the codes.
    products = reliable_checkpoint(held.rdd.zipWithIndex().map(lambda row: (row[1], *row[0]))
                                   .toDF("number long, product string, n long"))
    numbered = products.select("number", F.col("product").alias("stock_code")).hint("shuffle_hash")
    invoices = reliable_checkpoint(items.join(numbered, "stock_code")
                                   .groupBy("invoice_no").agg(F.collect_list("number").alias("numbers")).select("numbers"))
    total = invoices.count()
    pairs = invoices.mapInArrow(_count_pairs, "pair long, invoices long").groupBy("pair").agg(F.sum("invoices").alias("invoices"))
    a, b = (products.select(F.col("number").alias(f"number_{x}"), F.col("product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}"))
            for x in "ab")
    both = (pairs.withColumn("number_a", F.shiftright("pair", 32)).join(a, "number_a")
            .withColumn("number_b", F.col("pair").bitwiseAND(F.lit(2 ** 32 - 1))).join(b, "number_b"))
    return both.select("product_a", "product_b", "invoices",
                       (100 * F.col("invoices") / F.col("n_a")).alias("a_to_b_pct"),
                       (100 * F.col("invoices") / F.col("n_b")).alias("b_to_a_pct"),
                       (F.col("invoices") * F.lit(total).cast("double") / (F.col("n_a") * F.col("n_b"))).alias("lift"))
