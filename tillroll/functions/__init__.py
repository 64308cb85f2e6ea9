"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from tillroll.functions.columns import (
    customer_id_normalized,
    month_offset,
    month_start,
    nan_to_null,
    price_in_cents,
    round_ratio,
)

__all__ = ["customer_id_normalized", "month_offset", "month_start", "nan_to_null",
           "price_in_cents", "round_ratio"]
