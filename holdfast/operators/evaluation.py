"""Exact ranking metrics for rows with a ``score`` and a binary label, computed per group (e.g. scoring date).

Rows are aggregated by score before sorting, so tied rows always cross a threshold together and even a score
shared by a third of all members becomes a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import ratio_or_zero, multiply_as_decimal, stable_sum
from holdfast.operators.ordering import with_group_rank, with_running_totals

METRICS = ("pr_auc", "precision_at_top_share", "recall_at_top_share")


def top_count(member_count: Column, share: float) -> Column:
    """Return the number of members in the top ``share``, rounded down with a minimum of one."""
    return F.greatest(F.floor(multiply_as_decimal(member_count, share)), F.lit(1)).cast(
        "long"
    )


def count_by_score(
    predictions: DataFrame, by: Sequence[str], label_col: str = "churned"
) -> DataFrame:
    """Count ``members`` and ``positives`` per group and distinct score."""
    return predictions.groupBy(*by, "score").agg(
        F.count("*").alias("members"), F.sum(label_col).alias("positives")
    )


def threshold_curve(
    predictions: DataFrame, by: Sequence[str], label_col: str = "churned"
) -> DataFrame:
    """Extend ``count_by_score`` with cumulative counts and group totals.

    ``flagged`` counts the members at or above each score, and ``hits`` counts the true positives among them.
    """
    totals = with_running_totals(
        count_by_score(predictions, by, label_col),
        by,
        [F.desc("score")],
        ["members", "positives"],
    )
    return totals.withColumnsRenamed(
        {"running_members": "flagged", "running_positives": "hits"}
    )


def ranking_metrics(curve: DataFrame, by: Sequence[str], top_share: float) -> DataFrame:
    """Compute step-wise average precision (``pr_auc``) and the cutoff, precision and recall at ``top_share`` per group.

    The cutoff is the ``top_k``-th highest score. It is inclusive, so ties can flag more than ``top_k`` members.
    """
    top_k = F.col("top_k")
    flagged = F.col("flagged")
    positives = F.col("positives")
    is_cutoff = (flagged >= top_k) & (flagged - F.col("members") < top_k)
    weighted_precision = F.when(positives > 0, positives * (F.col("hits") / flagged))
    return (
        curve.withColumn("top_k", top_count(F.col("total_members"), top_share))
        .groupBy(*by, "top_k")
        .agg(
            F.sum("members").alias("members"),
            F.sum("positives").alias("positives"),
            stable_sum(weighted_precision).alias("pr_auc"),
            F.max(F.when(is_cutoff, F.col("score"))).alias("cutoff"),
            F.max(F.when(is_cutoff, flagged)).alias("flagged"),
            F.max(F.when(is_cutoff, F.col("hits"))).alias("hits"),
        )
        .withColumns(
            {
                "pr_auc": ratio_or_zero("pr_auc", "positives"),
                "precision_at_top_share": ratio_or_zero("hits", "flagged"),
                "recall_at_top_share": ratio_or_zero("hits", "positives"),
            }
        )
    )


def evaluate(
    predictions: DataFrame,
    by: Sequence[str],
    top_share: float,
    label_col: str = "churned",
) -> DataFrame:
    """Compute ``ranking_metrics`` directly from scored rows."""
    return ranking_metrics(threshold_curve(predictions, by, label_col), by, top_share)


def curve_rates(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and false positive rate at every threshold of a ``threshold_curve``."""
    negatives = F.col("total_members") - F.col("total_positives")
    return curve.select(
        *by,
        F.col("score").alias("threshold"),
        "flagged",
        "hits",
        ratio_or_zero("hits", "flagged").alias("precision"),
        ratio_or_zero("hits", "total_positives").alias("recall"),
        ratio_or_zero(F.col("flagged") - F.col("hits"), negatives).alias(
            "false_positive_rate"
        ),
    )


def decile_lift(
    predictions: DataFrame, by: Sequence[str], label_col: str = "churned"
) -> DataFrame:
    """Compute predicted churn, actual churn and lift per score decile. Ties are broken by ``member_id``."""
    deciles = (
        with_group_rank(predictions, by, [F.desc("score"), "member_id"])
        .groupBy(*by, F.expr("1 + (10 * place) div group_size").alias("decile"))
        .agg(
            F.count("*").alias("members"),
            F.sum(label_col).alias("positives"),
            F.avg("score").alias("mean_score"),
        )
    )
    group_window = Window.partitionBy(*by)
    total_positives = F.sum("positives").over(group_window)
    churn_rate = F.col("positives") / F.col("members")
    return deciles.withColumns(
        {
            "churn_rate": churn_rate,
            "lift": F.try_divide(
                churn_rate, total_positives / F.sum("members").over(group_window)
            ),
            "cumulative_recall": F.try_divide(
                F.sum("positives").over(group_window.orderBy("decile")), total_positives
            ),
        }
    )
