"""Numeric column expressions shared by the matrix and path operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The unreached distance as the text formats print it (the largest 64-bit integer).
UNREACHED = 9223372036854775807


def narrow_float32(value: Column) -> Column:
    """Round a double to the nearest single-precision value and widen it back."""
    return value.cast("float").cast("double")


def positive_zero(value: Column) -> Column:
    """Turn -0.0 into 0.0 and leave every other value (and NULL) as it is."""
    return value + F.lit(0.0)


def checked_add(left: Column, right: Column, what: str) -> Column:
    """``left + right`` for bigints; fails the task instead of wrapping on overflow.

    ``try_add`` returns NULL on overflow whatever the session's ANSI setting is, so the
    check does not depend on session configuration.
    """
    total = F.try_add(left, right)
    return F.when(
        total.isNull() & left.isNotNull() & right.isNotNull(),
        F.raise_error(F.lit(f"64-bit overflow while adding {what}")),
    ).otherwise(total)
