"""Exact arithmetic on monetary amounts. All rounding is half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, try_mod, when, zeroifnull


def to_money(amount: Column) -> Column:
    """Cast an amount to 2 decimal places, with enough precision for any total."""
    return amount.cast("decimal(38,2)")


def whole_units(amount: Column) -> Column:
    """Round an amount to whole currency units, as reported in the marts."""
    return amount.cast("decimal(38,0)")


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the amounts matching an optional condition, returning 0 instead of null if none do."""
    amount = col(amount) if isinstance(amount, str) else amount
    return to_money(
        zeroifnull(F.sum(amount if condition is None else when(condition, amount)))
    )


def rounded_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Return the exact quotient rounded to ``places`` (at most 5), or null if the divisor is 0.

    Spark rounds high-precision decimal division to 6 places, and double rounding can be off by
    one in the last digit. Subtracting the remainder first truncates the quotient to
    ``places + 1`` decimal places, so it is rounded only once.
    """
    scale_factor = lit(Decimal(10 ** (places + 1)))
    scaled = dividend * scale_factor
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor) / scale_factor
    return truncated.cast(f"decimal(38,{places})")


def rounded_percent(part: Column, whole: Column, places: int = 2) -> Column:
    """Return ``100 * part / whole`` as an exactly rounded decimal, or null if ``whole`` is 0."""
    return rounded_ratio(part * 100, whole, places)


def percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` as an unrounded double, or null if ``whole`` is 0."""
    return try_divide((part * 100).cast("double"), whole.cast("double"))
