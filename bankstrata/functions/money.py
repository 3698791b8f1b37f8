"""Monetary amounts, sums and ratios with safe handling of NaN, infinity and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles at or above this magnitude lack cent precision, so such amounts are treated as data entry errors.
MAX_AMOUNT = 1e15
# Output type for exact totals.
MONEY_TYPE = "decimal(38,2)"


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; return null for null. Spark orders NaN above infinity."""
    return F.abs(column) < math.inf


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), F.col(column))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_finite(column: str) -> Column:
    """Sum the finite values of a column, returning 0 if there are none."""
    return total(finite_or_null(column))


def is_valid_amount(column: str) -> Column:
    """Check whether an amount is finite and within range for ``round_to_cents``."""
    return F.abs(column) < MAX_AMOUNT


def round_to_cents(column: str) -> Column:
    """Cast a valid amount to a two-place decimal so that sums are exact, rounding half away from zero."""
    return F.col(column).cast("decimal(18,2)")


def debt_income_ratio(monthly_debt: Column, annual_income: Column) -> Column:
    """Divide monthly debt by monthly income; return null if the income is 0."""
    return F.try_divide(monthly_debt, annual_income / 12)
