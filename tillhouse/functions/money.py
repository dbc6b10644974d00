"""Exact monetary arithmetic. Amounts stay decimal; only proportions are floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

MONEY_TYPE = "decimal(38,2)"
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def sum_amount(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def sum_amount_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def line_net_amount() -> Column:
    """Return an order line's amount after discount, or null if quantity, price or discount is null."""
    return col("quantity") * col("unit_price") - col("discount_amount")


def rounded_ratio(amount: Column, count: Column, decimals: int) -> Column:
    """Divide an amount by an integer count, rounding half away from zero. Return null if the count is 0.

    Spark gives the quotient of a 38-digit decimal a scale of only 6, and double rounding can change the last
    digit. Casting the amount to a lower precision first gives a scale of 18.
    """
    quotient = try_divide(amount.cast("decimal(22,2)"), count.cast("decimal(20,0)"))
    return F.round(quotient, decimals).cast(f"decimal(38,{decimals})")


def to_cents(amount: Column) -> Column:
    """Convert an amount to a whole number of cents."""
    return (amount * 100).cast(_INTEGER_DECIMAL_TYPE)


def prorate(amount: Column, part: Column, total: Column) -> Column:
    """Return ``amount * part / total``, rounded once to cents, half away from zero. ``total`` is a positive integer."""
    numerator = to_cents(amount) * part.cast(_INTEGER_DECIMAL_TYPE)
    total = total.cast(_INTEGER_DECIMAL_TYPE)
    rounded_cents = call_function(
        "div", 2 * numerator + when(numerator < 0, -total).otherwise(total), 2 * total
    )
    return (rounded_cents.cast("decimal(20,0)") / 100).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
