"""Approximate aggregations using bounded-size sketches, for metrics that must be cheap to refresh or merge."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import month_label, month_number, quarter_label
from holdfast.operators.audience import build_date_spine
from holdfast.operators.cohorts import explode_active_months, with_cohort_size
from holdfast.operators.evaluation import top_count
from holdfast.operators.features import NUMERIC_INPUTS
from holdfast.runtime import materialize

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# Each length is a multiple of the previous one, so each window is a union of a few shorter windows.
SKETCH_WINDOWS = (7, 28, 84)

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def cohort_sketches(profiles: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of active members per ``cohort`` and ``month``, with the cohort size."""
    grouped = explode_active_months(profiles).groupBy("cohort", "month")
    sketches = grouped.agg(
        F.count("*").alias("members"),
        F.hll_sketch_agg("member_id", HLL_LG_CONFIG_K).alias("sketch"),
    )
    return with_cohort_size(sketches).drop("members")


def estimate_retention(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and quarterly retention using only the output of ``cohort_sketches``."""
    month = F.col("month")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn(
            "period",
            F.explode(F.array(month_label(month), quarter_label(F.floor(month / 3)))),
        )
        .groupBy(
            month_label(F.col("cohort")).alias("cohort_month"),
            "period",
            "total_members",
        )
        .agg(F.least(estimate, "total_members").alias("retained_estimate"))
        .withColumn(
            "retention_estimate", F.col("retained_estimate") / F.col("total_members")
        )
    )


def daily_sketches(checkins: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of active members per ``day``."""
    grouped = checkins.groupBy(F.col("class_ts").cast("date").alias("day"))
    return grouped.agg(F.hll_sketch_agg("member_id", HLL_LG_CONFIG_K).alias("sketch"))


def estimate_active(sketches: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Estimate distinct members in each day's trailing windows using only the output of ``daily_sketches``."""
    estimates = build_date_spine(sketches.sparkSession, start_date, end_date)
    previous_length = 1
    for length in SKETCH_WINDOWS:
        sketches = (
            sketches.withColumn(
                "later", F.explode(F.lit(list(range(0, length, previous_length))))
            )
            .groupBy(F.date_add("day", "later").alias("day"))
            .agg(F.hll_union_agg("sketch").alias("sketch"))
        )
        window_estimates = sketches.select(
            "day", F.hll_sketch_estimate("sketch").alias(f"active_{length}d")
        )
        estimates = estimates.join(window_estimates, "day", "left")
        previous_length = length
    return estimates.na.fill(0)


def estimate_cutoffs(scores: DataFrame, top_share: float) -> DataFrame:
    """Estimate each date's top-share cutoff without ranking, with an exact count of scores at or above it."""
    scores = materialize(scores.select("scored_on", "score"))
    cutoff = F.lit(0.0) - F.percentile_approx(
        -F.col("score"), top_share, PERCENTILE_ACCURACY
    )
    cutoffs = scores.groupBy("scored_on").agg(cutoff.alias("cutoff"))
    return (
        scores.join(
            F.broadcast(cutoffs), "scored_on"
        )  # Safe to broadcast: one row per date
        .groupBy("scored_on")
        .agg(
            F.count("*").alias("members"),
            top_count(F.count("*"), top_share).alias("top_k"),
            F.max("cutoff").alias("cutoff"),
            F.count_if(F.col("score") >= F.col("cutoff")).alias("flagged"),
        )
    )


def estimate_percentiles(features: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of each numeric model input per plan class. Values are observed, never interpolated."""
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_aggs = (
        F.percentile_approx(name, fractions, PERCENTILE_ACCURACY).alias(name)
        for name in NUMERIC_INPUTS
    )
    percentile_map = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "values"
    )
    return (
        features.groupBy("plan_norm")
        .agg(F.count("*").alias("members"), *percentile_aggs)
        .unpivot(["plan_norm", "members"], NUMERIC_INPUTS, "feature", "values")
        .select("*", F.explode(percentile_map).alias("percentile", "value"))
        .select("plan_norm", "feature", "percentile", "members", "value")
    )


def estimate_heavy_hitters(checkins: DataFrame, min_share: float) -> DataFrame:
    """Find accounts with roughly ``min_share`` or more of a quarter's check-ins, without a count for every member.

    The frequent-items sketch is sized to keep its error below 10% of ``min_share``. The reporting threshold is
    90% of ``min_share``, so there are no false negatives.
    """
    threshold = 0.9 * min_share
    max_items_tracked = int(60 / min_share)
    top_members = F.expr(
        f"approx_top_k(member_id, {int(2 / min_share)}, {max_items_tracked})"
    )
    share_estimate = F.col("count") / F.col("quarter_checkins")
    return (
        checkins.groupBy(F.floor(month_number(F.col("class_ts")) / 3).alias("quarter"))
        .agg(F.count("*").alias("quarter_checkins"), top_members.alias("busiest"))
        .select("quarter", "quarter_checkins", F.inline("busiest"))
        .filter(share_estimate >= threshold)
        .select(
            quarter_label(F.col("quarter")).alias("quarter"),
            F.col("item").alias("member_id"),
            "quarter_checkins",
            F.col("count").alias("checkins_estimate"),
            share_estimate.alias("share_estimate"),
        )
    )
