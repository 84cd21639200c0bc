"""Poisson bootstrap confidence intervals for average precision.

Each resample gives every member a Poisson(1) weight. Members that are equivalent under the metric share one
draw, since a sum of Poisson weights is also Poisson. The ranking is partitioned into blocks of bounded size;
each block samples all its resamples as one matrix, and only per-block totals are shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import ratio_or_zero, stable_sum
from holdfast.runtime import materialize


def resampled_average_precision(
    curve_df: DataFrame,
    group_col: str,
    num_resamples: int,
    seed: int,
    block_steps: int = 10_000,
) -> DataFrame:
    """Compute ``pr_auc`` for each group of a ``threshold_curve`` and each bootstrap ``resample``."""
    # A step with no positives only affects the next step with positives. Both share `hits_before`, so merge them.
    steps_df = materialize(
        curve_df.groupBy(
            group_col, (F.col("hits") - F.col("positives")).alias("hits_before")
        )
        .agg(
            F.sum("positives").alias("positives"),
            F.sum(F.col("members") - F.col("positives")).alias("negatives"),
        )
        .withColumn("block", F.floor(F.col("hits_before") / block_steps))
        .withColumn(
            "seed", F.shiftrightunsigned(F.xxhash64(F.lit(seed), group_col, "block"), 1)
        )
    )

    # The helpers are nested so that they are pickled by value and executors do not need the package installed.
    def sample_counts(block_pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rates = block_pdf.sort_values("hits_before")[
            ["positives", "negatives"]
        ].to_numpy()
        samples = np.random.default_rng(int(block_pdf["seed"].iloc[0])).poisson(
            rates, (num_resamples, *rates.shape)
        )
        return samples[:, :, 0], samples.sum(axis=2)

    def build_resample_rows(
        block_pdf: pd.DataFrame, **columns: np.ndarray
    ) -> pd.DataFrame:
        keys = {
            group_col: block_pdf[group_col].iloc[0],
            "block": block_pdf["block"].iloc[0],
            "resample": np.arange(num_resamples),
        }
        return pd.DataFrame({**keys, **columns})

    def compute_block_totals(block_pdf: pd.DataFrame) -> pd.DataFrame:
        positives, member_counts = sample_counts(block_pdf)
        return build_resample_rows(
            block_pdf, hits=positives.sum(axis=1), flagged=member_counts.sum(axis=1)
        )

    def compute_precision_sums(
        block_pdf: pd.DataFrame, offsets_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        positives, member_counts = sample_counts(block_pdf)
        offsets_pdf = offsets_pdf.sort_values("resample")
        true_positives = positives.cumsum(axis=1) + offsets_pdf[["hits"]].to_numpy()
        predicted_positives = (
            member_counts.cumsum(axis=1) + offsets_pdf[["flagged"]].to_numpy()
        )
        weighted_precision = positives * (
            true_positives / np.maximum(predicted_positives, 1)
        )
        return build_resample_rows(
            block_pdf,
            positives=positives.sum(axis=1),
            weighted=weighted_precision.sum(axis=1),
        )

    def group_by_block(df: DataFrame) -> GroupedData:
        # Blocks are small but compute-heavy, so set the partition count explicitly to stop AQE coalescing by size.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(num_partitions, group_col, "block").groupBy(
            group_col, "block"
        )

    key_schema = f"{group_col} {steps_df.schema[group_col].dataType.simpleString()}, block bigint, resample bigint"
    preceding_blocks = (
        Window.partitionBy(group_col, "resample")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        group_by_block(steps_df)
        .applyInPandas(
            compute_block_totals, f"{key_schema}, hits bigint, flagged bigint"
        )
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0))
                for name in ("hits", "flagged")
            }
        )
    )
    return (
        group_by_block(steps_df)
        .cogroup(group_by_block(offsets_df))
        .applyInPandas(
            compute_precision_sums, f"{key_schema}, positives bigint, weighted double"
        )
        .groupBy(group_col, "resample")
        .agg(
            ratio_or_zero(stable_sum(F.col("weighted")), F.sum("positives")).alias(
                "pr_auc"
            )
        )
    )


def average_precision_interval(
    curve_df: DataFrame,
    group_col: str,
    num_resamples: int,
    seed: int,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the bootstrap percentile interval (``ci_low``, ``ci_high``) of average precision for each group."""
    tail_probability = (1 - confidence) / 2
    return (
        resampled_average_precision(curve_df, group_col, num_resamples, seed)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("resamples"),
            F.percentile("pr_auc", tail_probability).alias("ci_low"),
            F.percentile("pr_auc", 1 - tail_probability).alias("ci_high"),
        )
    )
