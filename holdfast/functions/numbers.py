"""Numeric expressions that are safe in ANSI mode and deterministic regardless of partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def multiply_as_decimal(count: Column, fraction: float) -> Column:
    """Compute ``count * fraction`` in decimal arithmetic to avoid off-by-one errors when the result is rounded."""
    return count * F.lit(Decimal(str(fraction)))


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("long")


def stable_sum(value: Column) -> Column:
    """Sum doubles as decimals with scale 18, so the result does not depend on row order."""
    return F.sum(value.cast("decimal(38,18)")).cast("double")
