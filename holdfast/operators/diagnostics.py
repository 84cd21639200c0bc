"""Exact statistics for checking the numeric features without fitting a model.

All statistics are computed from one row per feature and distinct value. The features are integer counts of days
or check-ins, so a log of n rows has at most about sqrt(2n) distinct values, regardless of the number of members.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import date_array, date_literal
from holdfast.operators.features import NUMERIC_INPUTS
from holdfast.runtime import create_small_df


def _weighted_mean(value_col: str, weight: Column) -> Column:
    return F.try_divide(F.sum(F.col(value_col).cast("double") * weight), F.sum(weight))


def label_correlations(training_df: DataFrame) -> DataFrame:
    """Return each feature's mean for churned and retained members, and its Pearson and Spearman correlation with churn."""
    member_count = F.col("members")
    churned_count = F.col("churned")
    feature_window = Window.partitionBy("feature")
    total_count = F.sum(member_count).over(feature_window)
    cumulative_count = F.sum(member_count).over(feature_window.orderBy("value"))
    mean = F.sum(F.col("value") * member_count).over(feature_window) / total_count

    def correlate_with_label(col_name: str) -> Column:
        # With a centred feature and a binary label, the covariance numerator is the feature's sum over the positives.
        label_sum_squares = F.sum(churned_count) * (
            1 - F.sum(churned_count) / F.sum(member_count)
        )
        corr = F.try_divide(
            F.sum(F.col(col_name) * churned_count),
            F.sqrt(F.sum(F.col(col_name) ** 2 * member_count) * label_sum_squares),
        )
        return F.when(
            F.count("*") > 1, F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
        )

    stats_df = (
        training_df.unpivot("churned", NUMERIC_INPUTS, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("members"), F.sum("churned").alias("churned"))
        .withColumns(
            {
                "centred": F.col("value") - mean,
                "centred_rank": cumulative_count - (member_count + total_count) / 2,
            }
        )
        .groupBy("feature")
        .agg(
            _weighted_mean("value", churned_count).alias("mean_churned"),
            _weighted_mean("value", member_count - churned_count).alias(
                "mean_retained"
            ),
            correlate_with_label("centred").alias("pearson"),
            correlate_with_label("centred_rank").alias("spearman"),
        )
    )
    return create_small_df(
        training_df.sparkSession, zip(NUMERIC_INPUTS), "feature string"
    ).join(stats_df, "feature", "left")


def distribution_drift(
    snapshots_df: DataFrame, baseline_date: date, comparison_dates: Sequence[date]
) -> DataFrame:
    """Return the baseline mean, current mean and Kolmogorov-Smirnov distance per comparison date and feature."""
    key_cols = ["snapshot_date", "feature"]
    baseline_count = F.col("then")
    current_count = F.col("now")
    is_baseline = F.col("snapshot_date") == date_literal(baseline_date)
    target_dates = F.when(is_baseline, date_array(comparison_dates)).otherwise(
        F.array("snapshot_date")
    )
    window = Window.partitionBy(*key_cols)

    def compute_ecdf(member_count: Column) -> Column:
        return F.try_divide(
            F.sum(member_count).over(window.orderBy("value")),
            F.sum(member_count).over(window),
        )

    drift_df = (
        snapshots_df.unpivot("snapshot_date", NUMERIC_INPUTS, "feature", "value")
        .groupBy(*key_cols, "value")
        .count()
        .withColumn("compared_on", F.explode(target_dates))
        .groupBy("compared_on", "feature", "value")
        .agg(
            F.sum(F.when(is_baseline, F.col("count")).otherwise(0)).alias("then"),
            F.sum(F.when(is_baseline, 0).otherwise(F.col("count"))).alias("now"),
        )
        .withColumnRenamed("compared_on", "snapshot_date")
        .withColumn(
            "distance",
            F.abs(compute_ecdf(baseline_count) - compute_ecdf(current_count)),
        )
        .groupBy(*key_cols)
        .agg(
            _weighted_mean("value", baseline_count).alias("baseline_mean"),
            _weighted_mean("value", current_count).alias("current_mean"),
            F.max("distance").alias("ks_distance"),
        )
    )
    expected_keys = [
        (day, feature) for day in comparison_dates for feature in NUMERIC_INPUTS
    ]
    return create_small_df(
        snapshots_df.sparkSession, expected_keys, "snapshot_date date, feature string"
    ).join(drift_df, key_cols, "left")
