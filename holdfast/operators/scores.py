"""Process risk scores supplied per member and date by an external scorer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null
from holdfast.functions.risk import risk_text, risk_tier
from holdfast.functions.times import date_array, midnight
from holdfast.operators.evaluation import evaluate
from holdfast.operators.labels import churn_flag_at, exclude_staff

UNSCORED = "Unscored"


def filter_finite_scores(raw_scores: DataFrame) -> DataFrame:
    """Filter to rows with a finite score, without clipping or deduplicating."""
    return raw_scores.select("member_id", "scored_on", "score").filter(
        finite_or_null(F.col("score")).isNotNull()
    )


def deduplicate_finite_scores(raw_scores: DataFrame) -> DataFrame:
    """Apply ``filter_finite_scores`` and drop duplicate scores for each member and date."""
    return filter_finite_scores(raw_scores).distinct()


def labelled_scores(raw_scores: DataFrame, roster: DataFrame) -> DataFrame:
    """Return valid scores for non-staff members, labelled with ``churned`` as of the scoring date."""
    members = exclude_staff(
        deduplicate_finite_scores(raw_scores).join(roster, "member_id", "left")
    )
    return members.select(
        "member_id",
        "scored_on",
        "score",
        churn_flag_at(midnight(F.col("scored_on"))).alias("churned"),
    )


def compute_top_share_cutoffs(scores: DataFrame, top_share: float) -> DataFrame:
    """Compute the exact minimum score of the highest-risk ``top_share`` of members per date."""
    return evaluate(
        scores.withColumn("churned", F.lit(0)), ["scored_on"], top_share
    ).select("scored_on", "cutoff")


def assign_risk_tiers(raw_scores: DataFrame, top_share: float) -> DataFrame:
    """Format each score, assign its risk tier, and flag whether it is in the top share for its date."""
    cutoffs = compute_top_share_cutoffs(
        deduplicate_finite_scores(raw_scores), top_share
    )
    score = F.col("score")
    return (
        raw_scores.select("member_id", "scored_on", "score")
        .distinct()
        .join(
            F.broadcast(cutoffs), "scored_on", "left"
        )  # Safe to broadcast: one row per date
        .select(
            "member_id",
            "scored_on",
            risk_text(score).alias("risk_score"),
            risk_tier(score).alias("risk_tier"),
            (finite_or_null(score) >= F.col("cutoff")).alias("in_top_share"),
        )
    )


def count_tier_transitions(raw_scores: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count members per risk tier transition between consecutive scoring ``dates``."""
    scoring_dates = date_array(dates)
    next_date = F.get(
        scoring_dates, F.array_position(scoring_dates, F.col("scored_on")).cast("int")
    )
    is_earlier = F.col("is_earlier") == 1

    # Emit each score twice: as the current score for its own date and as the previous score for the next date.
    exploded_scores = filter_finite_scores(raw_scores).select(
        "member_id",
        "score",
        F.posexplode(F.array("scored_on", next_date)).alias(
            "is_earlier", "compared_on"
        ),
    )
    tier_pairs = (
        exploded_scores.filter(F.col("compared_on") > F.get(scoring_dates, 0))
        .groupBy("member_id", F.col("compared_on").alias("scored_on"))
        .agg(
            F.max(F.when(is_earlier, F.col("score"))).alias("from_tier"),
            F.max(F.when(~is_earlier, F.col("score"))).alias("to_tier"),
        )
        .withColumns(
            {
                name: F.coalesce(risk_tier(F.col(name)), F.lit(UNSCORED))
                for name in ("from_tier", "to_tier")
            }
        )
    )
    transitions = tier_pairs.groupBy("scored_on", "from_tier", "to_tier").agg(
        F.count("*").alias("members")
    )
    from_tier_total = F.sum("members").over(
        Window.partitionBy("scored_on", "from_tier")
    )
    return transitions.withColumn("share", F.col("members") / from_tier_total)
