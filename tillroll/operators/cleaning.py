"""Typing and cleaning of invoice lines.

The cleaning rules are kept as one ordered list of *failure* predicates so
that the cleaned table, the quarantine of rejected lines and the cleaning
funnel can never disagree: a line is kept exactly when no rule fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import (CANCELLATION_PREFIX, DEFAULT_COUNTRY, PIPELINE, TEST_MARKER,
                             Profile, profile_named)
from tillroll.functions.columns import customer_id_normalized, nan_to_null, price_in_cents
from tillroll.schemas import RAW_COLUMNS
from tillroll.session import reliable_checkpoint

# Rule names in the order they are applied; the first failing one labels a rejected line.
RULE_ORDER = ("cancellation", "no_customer", "bad_quantity_or_price", "other_country",
              "excluded_code", "test_item")
# Step names of the cleaning funnel, one per rule, after the untouched input.
FUNNEL_STEPS = ("raw", "no_cancellation", "has_customer", "positive_quantity_price", "country",
                "product_code", "no_test")


def rename_by_position(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Give the first eight columns of an export their canonical names, whatever their headers; ``keep`` names others to carry along."""
    if len(df.columns) < len(RAW_COLUMNS):
        raise ValueError(f"expected at least {len(RAW_COLUMNS)} columns, found {len(df.columns)}")
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, RAW_COLUMNS)], *keep)


def coerce_types(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type text columns of an export as landed lines.

    Numbers are lenient (a bad value becomes null; quantities go through a
    decimal so ``6.0`` reads as 6); the invoice time must parse, and a bad
    value raises. ``keep`` names columns to carry along.
    """
    return df.select(
        F.col("invoice_no").cast("string"), F.col("stock_code").cast("string"),
        F.col("description").cast("string"),
        F.col("quantity").cast("string").try_cast("decimal(38,10)").try_cast("int").alias("quantity"),
        F.to_timestamp_ntz(F.col("invoice_date").cast("string")).alias("invoice_date"),
        F.col("unit_price").cast("string").try_cast("double").alias("unit_price"),
        F.col("customer_id").cast("string"), F.col("country").cast("string"), *keep)


def raw_transactions(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed raw transaction table from landed lines.

    Customer ids are trimmed and ``nan`` becomes null; prices are stored as
    decimal(10,2) (rounded half away from zero, NaN to null). No row is
    removed or added. ``keep`` names landed columns to carry along.
    """
    return lines.select(
        "invoice_no", "stock_code", "description", "quantity", "invoice_date",
        price_in_cents("unit_price").alias("unit_price"),
        customer_id_normalized("customer_id").alias("customer_id"),
        "country", *keep,
    )


def notebook_lines(lines: DataFrame) -> DataFrame:
    """Raw lines as the exploratory analysis reads them: ids normalised, prices unrounded."""
    return lines.select(
        "invoice_no", "stock_code", "description", "quantity", "invoice_date",
        nan_to_null("unit_price").alias("unit_price"),
        customer_id_normalized("customer_id").alias("customer_id"),
        "country",
    )


def _text_rule(test: Column, null_fails: bool) -> Column:
    """A text test that fails the line; a null value fails only under SQL logic."""
    return F.coalesce(test, F.lit(null_fails))


def _in_country(country: str | None) -> Column:
    return F.col("country").isNotNull() if country is None else F.col("country") == F.lit(country)


def rule_failures(profile: Profile | str = PIPELINE, country: str | None = DEFAULT_COUNTRY,
                  excluded_codes: Sequence[str] = ()) -> dict[str, Column]:
    """Ordered map of rule name to a never-null column that is true when the line fails it.

    With no country, lines of every named country pass.
    """
    p = profile_named(profile)
    cust = F.col("customer_id")
    missing_customer = cust.isNull()
    if p.empty_customer_is_missing:
        missing_customer = missing_customer | (cust == F.lit(""))
    rules = {
        "cancellation": _text_rule(F.col("invoice_no").startswith(CANCELLATION_PREFIX), p.null_text_fails),
        "no_customer": missing_customer,
        "bad_quantity_or_price": ~F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False)),
        "other_country": ~F.coalesce(_in_country(country), F.lit(False)),
    }
    if p.product_rules:
        codes = list(excluded_codes)
        is_excluded = F.col("stock_code").isin(codes) if codes else F.lit(False)
        rules["excluded_code"] = _text_rule(is_excluded, p.null_text_fails)
        rules["test_item"] = _text_rule(F.lower(F.col("description")).contains(TEST_MARKER), p.null_text_fails)
    return {name: rules[name] for name in RULE_ORDER if name in rules}


def kept_condition(profile: Profile | str = PIPELINE, country: str | None = DEFAULT_COUNTRY,
                   excluded_codes: Sequence[str] = ()) -> Column:
    """True exactly for lines that fail no rule.

    The plain comparisons on untransformed columns are implied by the rules
    but stated on their own so Catalyst can push them into the Parquet scan.
    """
    failures = list(rule_failures(profile, country, excluded_codes).values())
    fails = failures[0]
    for f in failures[1:]:
        fails = fails | f
    pushable = _in_country(country) & (F.col("quantity") > 0)
    return pushable & ~fails


def clean_transactions(raw: DataFrame, excluded_codes: Sequence[str] = (),
                       profile: Profile | str = PIPELINE,
                       country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Lines that pass every rule of the profile, with line revenue. Duplicates are kept.

    ``pipeline`` and ``sql`` expect the typed raw table (prices in cents) and
    return the invoice date as a date and revenue as decimal(18,2);
    ``notebook`` expects :func:`notebook_lines` and keeps the timestamp and
    unrounded doubles.
    """
    p = profile_named(profile)
    kept = raw.where(kept_condition(p, country, excluded_codes))
    if p.cents:
        revenue = (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)")
        date = F.to_date("invoice_date")
    else:
        revenue = F.col("quantity").cast("double") * F.col("unit_price")
        date = F.col("invoice_date")
    return kept.select(
        "invoice_no", "stock_code", "description", "quantity", date.alias("invoice_date"),
        "unit_price", "customer_id", "country", revenue.alias("line_revenue"))


def rejected_lines(raw: DataFrame, excluded_codes: Sequence[str] = (),
                   profile: Profile | str = PIPELINE,
                   country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Every line the cleaning drops, labelled with the first rule it fails.

    Kept plus rejected lines account for the whole input.
    """
    failures = rule_failures(profile, country, excluded_codes)
    reason = None
    for name, fails in failures.items():
        reason = F.when(fails, F.lit(name)) if reason is None else reason.when(fails, F.lit(name))
    return (raw.select(*RAW_COLUMNS, reason.alias("reject_reason"))
            .where(F.col("reject_reason").isNotNull()))


def first_failed_step(profile: Profile | str = PIPELINE, country: str = DEFAULT_COUNTRY,
                      excluded_codes: Sequence[str] = ()) -> Column:
    """1-based index of the first failing rule, or one past the last rule when none fails."""
    failures = list(rule_failures(profile, country, excluded_codes).values())
    step = None
    for i, fails in enumerate(failures, start=1):
        step = F.when(fails, F.lit(i)) if step is None else step.when(fails, F.lit(i))
    return step.otherwise(F.lit(len(failures) + 1))


def cleaning_funnel(raw: DataFrame, excluded_codes: Sequence[str] = (),
                    profile: Profile | str = PIPELINE,
                    country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Rows and customers left after each successive rule.

    One scan: each line gets the index of its first failing rule; a line
    survives every step before it. A customer survives a step when any of its
    lines does, so only the per-customer maximum is needed (a partial
    aggregate, safe for a customer holding a large share of lines).
    """
    p = profile_named(profile)
    steps = FUNNEL_STEPS if p.product_rules else FUNNEL_STEPS[:5]
    tagged = raw.select(F.col("customer_id"),
                        first_failed_step(p, country, excluded_codes).alias("fail_step"))
    spark = raw.sparkSession
    step_table = spark.createDataFrame([(i, s) for i, s in enumerate(steps)], "step_no int, step string")
    # One scan: lines per (customer, first failing step); a customer holding many lines is
    # reduced map-side like any other group.
    per_pair = tagged.groupBy("customer_id", "fail_step").agg(F.count(F.lit(1)).alias("rows"))
    per_pair = reliable_checkpoint(per_pair)
    by_step = per_pair.groupBy("fail_step").agg(F.sum("rows").alias("rows"))
    customers = (per_pair.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
                 .groupBy("customer_id").agg(F.max("fail_step").alias("reach"))
                 .groupBy("reach").agg(F.count(F.lit(1)).alias("customers")))
    # Both tables have at most one row per step; a line or customer counts at every step below its reach.
    rows_left = (step_table.join(by_step, by_step.fail_step > step_table.step_no, "left")
                 .groupBy("step_no").agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_left")))
    cust_left = (step_table.join(customers, customers.reach > step_table.step_no, "left")
                 .groupBy("step_no").agg(F.coalesce(F.sum("customers"), F.lit(0)).cast("long").alias("customers_left")))
    return (step_table.join(rows_left, "step_no").join(cust_left, "step_no")
            .select("step_no", "step", "rows_left", "customers_left").orderBy("step_no"))
