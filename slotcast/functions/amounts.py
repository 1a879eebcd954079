"""Arithmetic on amounts that behaves the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_LIMIT = 2.0**63


def total(amount: Column | str = "amount") -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return numerator / F.when(denominator > 0, denominator)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def truncate(value: Column) -> Column:
    """Truncate a double toward zero. The result stays a double, so it cannot overflow."""
    return value - value % 1


def whole_amount(prediction: Column) -> Column:
    """Truncate a prediction to a bigint, clipping negatives to 0. Return null if it is non-finite or too large."""
    is_valid = is_finite(prediction) & (prediction < _BIGINT_LIMIT)
    return F.when(is_valid, F.greatest(prediction, F.lit(0.0))).cast("long")


def fill_nulls_with_zero(amounts: Column | str) -> Column:
    """Replace null array elements with 0."""
    return F.transform(amounts, lambda amount: F.coalesce(amount, F.lit(0)))


def array_sum(amounts: Column | str, element_type: str = "long") -> Column:
    """Sum an array, which must not contain nulls."""
    return F.aggregate(
        amounts, F.lit(0).cast(element_type), lambda acc, amount: acc + amount
    )
