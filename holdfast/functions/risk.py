"""Risk tiers and display formatting for the churn scores shown to staff."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null

# Tier label -> inclusive upper bound on the score.
TIERS = {"Low": 0.3, "Medium": 0.5, "High": 0.7, "Very High": float("inf")}
TOP_TIER = "Very High"


def tier_level(score: Column) -> Column:
    """Return the zero-based tier index, or null if the score is null or non-finite."""
    finite_score = finite_or_null(score)
    return sum(
        (finite_score > upper_bound).cast("int") for upper_bound in TIERS.values()
    )


def risk_tier(score: Column) -> Column:
    """Return the tier label for the unrounded score, or null if the score is null or non-finite."""
    return F.get(F.lit(list(TIERS)), tier_level(score))


def risk_text(score: Column) -> Column:
    """Clip the score to [0, 1] and format it to two decimals, rounding half to even. Null if null or non-finite."""
    finite_score = finite_or_null(score)
    return F.format_number(
        F.when(finite_score <= 0, 0.0)
        .when(finite_score > 1, 1.0)
        .otherwise(finite_score),
        2,
    )
