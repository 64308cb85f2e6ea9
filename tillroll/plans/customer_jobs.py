"""Marketing jobs over the cleaned lines: who lapses, who returns, who moves between segments, what sells together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import bundles, forecasts, journeys, lifetime, prices, returns, sequences
from tillroll.plans import inputs
from tillroll.sources import tables


def winback_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lapse of 90 days, when a win-back email is due, and the customer's return."""
    return journeys.winback_triggers(inputs.cleaned(spark, data_dir))


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon first-time buyers buy again, to place the follow-up offer."""
    return journeys.second_purchase_curve(inputs.cleaned(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between segments from month to month."""
    return journeys.segment_migration(inputs.cleaned(spark, data_dir), tables.read_segment_rules(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together on one invoice, to choose bundles."""
    return bundles.product_bundles(inputs.cleaned(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in the last 28 days, day by day, to spot a shrinking base early."""
    return journeys.rolling_active_customers(inputs.cleaned(spark, data_dir))


def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases that each cancellation undoes, to take returned spend out of customer value."""
    return returns.cancellation_matches(inputs.raw_transactions(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's list prices over time and what was sold off-price, to see what discounts cost."""
    return prices.price_history(inputs.cleaned(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend expected of each customer in the next 90 days, to decide who deserves retention spending.

    The fitted parameters and their log-likelihood are logged.
    """
    return lifetime.lifetime_value(inputs.cleaned(spark, data_dir))


def next_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent orders in which customers buy products, to offer the right next one after a purchase."""
    return sequences.next_purchases(inputs.cleaned(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's revenue in the next three months, to plan stock and campaigns.

    The errors that the method would have made in the last three months are logged.
    """
    return forecasts.revenue_forecast(inputs.cleaned(spark, data_dir))
