"""Arithmetic on monetary amounts, which are stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_CENT = 0.005

# Rounding tolerance in cents, well above the floating-point error from summing doubles.
_EPSILON_CENTS = 1e-5


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, F.lit(0.0))


def round_cents(amount: Column) -> Column:
    """Round to whole cents, half away from zero, independently of summation order."""
    cents = F.rint(amount * 100 + F.signum(amount) * _EPSILON_CENTS)
    return cents / 100 + 0.0


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Divide by ``denominator`` if it rounds to at least one cent; otherwise return null."""
    return F.when(denominator >= HALF_CENT, F.try_divide(numerator, denominator))
