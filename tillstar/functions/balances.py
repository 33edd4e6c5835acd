"""Running totals that support retracting previously added amounts.

A sum of doubles is not reversible: rounding errors accumulate, and NaN or infinity cannot be
subtracted out. A balance is therefore a struct that stores in-range amounts as decimals and counts
infinities, treating NaN as one infinity of each sign.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.parsing import is_finite

# Amounts below this magnitude can be summed as decimals without overflow.
_DECIMAL_LIMIT = 1e15
_FIELDS = ("ordinary", "outsized", "above", "below")


def balance_entry(amount_col: str, sign: Column) -> Column:
    """Build an entry that adds (sign 1) or retracts (sign -1) an amount. Null counts as 0."""
    value = F.col(amount_col)
    fits_decimal = F.abs(value) < _DECIMAL_LIMIT

    def infinity_count_delta(infinity: float) -> Column:
        return (
            F.when(F.isnan(value) | (value == infinity), sign)
            .otherwise(0)
            .cast("bigint")
        )

    return F.struct(
        F.when(fits_decimal, sign * value)
        .otherwise(0.0)
        .cast("decimal(38,10)")
        .alias("ordinary"),
        F.when(~fits_decimal & is_finite(value), sign * value)
        .otherwise(0.0)
        .alias("outsized"),
        infinity_count_delta(math.inf).alias("above"),
        infinity_count_delta(-math.inf).alias("below"),
    )


def balance_sum(entry_col: str, window: WindowSpec | None = None) -> Column:
    """Sum entries or balances field by field, as an aggregate or over ``window``."""
    sums = {field: F.sum(f"{entry_col}.{field}") for field in _FIELDS}
    if window is not None:
        sums = {field: total.over(window) for field, total in sums.items()}
    return F.struct(*(total.alias(field) for field, total in sums.items()))


def round_balance(balance_col: str) -> Column:
    """Convert a balance to a double, rounded to cents."""
    decimal_sum, overflow_sum, pos_inf_count, neg_inf_count = (
        F.col(f"{balance_col}.{field}") for field in _FIELDS
    )
    return (
        F.when((pos_inf_count > 0) & (neg_inf_count > 0), math.nan)
        .when(pos_inf_count > 0, math.inf)
        .when(neg_inf_count > 0, -math.inf)
        .otherwise(F.round(decimal_sum, 2).cast("double") + overflow_sum)
    )
