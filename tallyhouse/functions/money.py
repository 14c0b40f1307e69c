"""Exact money arithmetic. All amounts are decimals, and rounding is half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import as_column, built_once

PRICE = "decimal(18,9)"
LINE_MONEY = "decimal(23,2)"
MONEY = "decimal(38,2)"


def line_value(quantity: Column | str, unit_price: Column | str) -> Column:
    """Multiply quantity by price and round to cents. A 19-digit quantity preserves all nine decimals until rounding."""
    return F.round(
        as_column(quantity).cast("decimal(19,0)") * as_column(unit_price).cast(PRICE), 2
    )


@built_once
def line_revenue() -> Column:
    """Compute `line_value` from a source line's `quantity` and floating-point `price`.

    Casting a double to a decimal goes through a string, which dominates the cost of a revenue scan. A fast path
    skips the cast when the price is a multiple of 0.0001 and the scaled product stays below 2^53, where double
    arithmetic is exact and gives the same result.
    """
    quantity = F.col("quantity")
    price = F.col("price")
    scaled_price = F.rint(price * 10_000)
    scaled_amount = quantity * scaled_price
    cents = F.call_function(
        "div", (scaled_amount + 50 * F.signum(scaled_amount)).cast("bigint"), F.lit(100)
    )
    exact_in_doubles = (scaled_price / 10_000 == price) & (F.abs(scaled_amount) < 1e15)
    return F.when(exact_in_doubles, cents * Decimal("0.01")).otherwise(
        line_value(quantity, price)
    )


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 instead of null when there are no values."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0))


def money_total(amount: Column | str, where: Column | None = None) -> Column:
    """Return `total` cast to the `MONEY` type used in reports."""
    return total(amount, where).cast(MONEY)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio as a double, or null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    decimals: int,
    multiplier: int = 1,
) -> Column:
    """Round `multiplier * numerator / denominator` to `decimals` places (at most five); null if `denominator` is 0.

    Decimal division keeps only six decimal places, so a value just below a half could be rounded up. To avoid
    double rounding, the quotient is truncated exactly to one extra digit and then rounded once.
    """
    scale_factor = 10 ** (decimals + 1)
    scaled = as_column(numerator).cast(MONEY) * (multiplier * scale_factor)
    divisor = as_column(denominator).cast(MONEY)
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(truncated / scale_factor, decimals)


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return `rounded_ratio` as a percentage."""
    return rounded_ratio(numerator, denominator, decimals, 100)
