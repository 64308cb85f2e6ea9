"""Column expressions: id normalisation, money, months and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters trimmed from both ends of a customer id: space, tab, newline and carriage return.
WHITE_SPACE = " \t\n\r"


def customer_id_normalized(c="customer_id") -> Column:
    """Trim surrounding white space; the text ``nan`` (a lost number) becomes null.

    An empty string stays empty, so later rules can tell it from a null.
    """
    trimmed = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.when(trimmed == F.lit("nan"), F.lit(None).cast("string")).otherwise(trimmed)


def nan_to_null(c) -> Column:
    """A floating NaN becomes null; in Spark NaN compares greater than any number."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def price_in_cents(c="unit_price") -> Column:
    """Store a typed-in price as decimal(10,2).

    The cast rounds half away from zero on the shortest decimal text of the
    double (0.015 gives 0.02, 0.004 gives 0.00); NaN and overflow give null.
    """
    return nan_to_null(c).try_cast("decimal(10,2)")


def month_start(c) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_offset(later, earlier) -> Column:
    """Whole calendar months between two dates: 31 January to 1 February is 1."""
    later, earlier = F.to_date(_col(later)), F.to_date(_col(earlier))
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")




def round_ratio(numerator, denominator, scale: int, mode: str = "half_even",
                numerator_scale: int = 0) -> Column:
    """``numerator / denominator`` rounded to ``scale`` places, exactly.

    ``numerator`` is a decimal with ``numerator_scale`` places (or an integer),
    ``denominator`` a positive integer. The quotient is formed in integer
    arithmetic, so ties are decided on the exact value: 1/32 of 100 is 3.125
    and gives 3.12 half to even, 3.13 half away from zero. Returns
    decimal(38, scale); null when the denominator is null or zero.
    """
    if mode not in ("half_even", "half_up"):
        raise ValueError(f"unknown rounding mode {mode!r}")
    big = "decimal(38,0)"
    num = (_col(numerator) * F.lit(10 ** (numerator_scale + scale))).cast(big)
    den = (_col(denominator) * F.lit(10 ** numerator_scale)).cast(big)
    mag = F.abs(num)
    rem = mag % den
    quo = ((mag - rem) / den).cast(big)
    twice = rem * F.lit(2)
    if mode == "half_even":
        tie_up = (quo % F.lit(2)) == F.lit(1)
    else:
        tie_up = F.lit(True)
    bump = F.when(twice > den, 1).when((twice == den) & tie_up, 1).otherwise(0)
    rounded = (quo + bump).cast(big)
    signed = F.when(num < 0, -rounded).otherwise(rounded)
    result = (signed / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    return F.when(den.isNull() | (den == 0), F.lit(None).cast(f"decimal(38,{scale})")).otherwise(result)
