"""Cleaning and scoring profiles.

The same business rules exist in three flavours that give different answers:

* ``pipeline`` (the default): pandas-style masks, so a null invoice, stock code
  or description never fails a text rule; prices are stored in cents first.
* ``sql``: three-valued SQL logic, so a null in any tested text column drops
  the line; percentile thresholds give equal values equal scores.
* ``notebook``: the exploratory version, with fewer rules, unrounded prices,
  timestamps kept and an empty customer id treated as a customer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    name: str
    # A null invoice, stock code or description fails the rule that tests it.
    null_text_fails: bool
    # An empty customer id counts as missing.
    empty_customer_is_missing: bool
    # Non-product stock codes and "test" descriptions are dropped.
    product_rules: bool
    # Prices are stored as decimal(10,2) before cleaning, revenue as cents.
    cents: bool
    # Rounding of report figures: "half_even" or "half_up".
    rounding: str


PIPELINE = Profile("pipeline", False, True, True, True, "half_even")
SQL = Profile("sql", True, True, True, True, "half_up")
NOTEBOOK = Profile("notebook", False, False, False, False, "half_even")

_PROFILES = {p.name: p for p in (PIPELINE, SQL, NOTEBOOK)}

DEFAULT_COUNTRY = "United Kingdom"
# The day after the last sale in the source data; recency is measured to it.
DEFAULT_SNAPSHOT = dt.date(2011, 12, 10)
# Prefix of a cancellation invoice number (case-sensitive).
CANCELLATION_PREFIX = "C"
# Case-insensitive substring that marks a test line in the description.
TEST_MARKER = "test"
# Worksheet the ingest job reads by default.
DEFAULT_SHEET = "Year 2010-2011"


def profile_named(name: str | Profile) -> Profile:
    if isinstance(name, Profile):
        return name
    try:
        return _PROFILES[name]
    except KeyError:
        raise ValueError(f"unknown profile {name!r}; use one of {sorted(_PROFILES)}") from None
