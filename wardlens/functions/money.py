"""Exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

# Data type of all computed monetary amounts.
MONEY = "decimal(22,2)"


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY)


def amount_due() -> Column:
    """Return the invoice total minus the amount paid. A null payment counts as zero; a null total returns null."""
    return col("total_amount") - coalesce("paid_amount", lit(0))


def line_value() -> Column:
    """Return an invoice line's quantity times its unit price, or null if either is null."""
    return col("quantity") * col("unit_price")


def rounded_quotient(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide a decimal and round once, half away from zero. Return null unless ``divisor`` is positive.

    Decimal division already rounds, so rounding its result causes double rounding and can turn 0.0049998 into 0.01.
    Subtracting the remainder first truncates the quotient exactly to ``places + 1`` decimal places.
    """
    remainder = dividend % (divisor * lit(Decimal(1).scaleb(-places - 1)))
    return when(divisor > 0, F.round((dividend - remainder) / divisor, places))


def rounded_mean_amount(amount: Column | str) -> Column:
    """Aggregate non-null amounts to their exact mean, rounded once to two decimal places."""
    return rounded_quotient(F.sum(amount), count(amount), 2).cast(MONEY)
