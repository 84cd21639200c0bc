"""Monotonic calibration of scores to churn probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.evaluation import count_by_score
from holdfast.runtime import materialize


def fit_isotonic_calibration(labelled_df: DataFrame) -> DataFrame:
    """Fit isotonic regression and return ``observations``, ``positives`` and the ``calibrated`` rate per distinct score.

    Spark runs pool adjacent violators (PAV) within each score range and merges only the pooled blocks. Block rates are
    distinct fractions, so there are far fewer blocks than scores.
    """
    counts_df = materialize(
        count_by_score(labelled_df, by=[]).withColumnRenamed("members", "observations")
    )
    if counts_df.isEmpty():
        return counts_df.withColumn("calibrated", F.lit(None).cast("double"))
    rates_df = counts_df.withColumn("rate", F.col("positives") / F.col("observations"))
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="observations",
        predictionCol="calibrated",
    )
    return regression.fit(rates_df).transform(counts_df)
