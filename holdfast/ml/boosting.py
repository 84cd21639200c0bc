"""Gradient-boosted churn model: a Spark ML pipeline with an ``Encoding`` stage and a GBT classifier."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.ml.encoding import VECTOR_COLUMN, Encoder
from holdfast.operators.features import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from holdfast.runtime import materialize, create_small_df
from holdfast.settings import Boosting

MODEL_TYPE = "gradient_boosted_trees"
HISTOGRAM_BINS = 255

_MIN_TASK_ROWS = 25_000
_MAX_TASK_ROWS = 2_000_000

ARCHIVE_SCHEMA = (
    "trained_on date, numeric_features array<string>, "
    "categorical_features array<struct<feature: string, categories: array<string>>>, slot_importances array<double>"
)


def build_default_encoder() -> Encoder:
    """Build the encoder for the churn model's seven standard features."""
    return Encoder(NUMERIC_INPUTS, CATEGORICAL_INPUTS)


def materialize_for_training(rows: DataFrame, count: int) -> DataFrame:
    """Repartition, sort and materialize ``rows``, choosing the number of partitions from the row ``count``.

    Iterative training runs hundreds of short jobs, so partitions must be large enough to justify the task overhead.
    The deterministic row order makes training reproducible.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(math.ceil(count / _MIN_TASK_ROWS), num_cores),
        math.ceil(count / _MAX_TASK_ROWS),
        1,
    )
    return materialize(
        rows.repartition(num_partitions, "member_id").sortWithinPartitions(
            *rows.columns
        )
    )


def fit(
    train_df: DataFrame, label: str, encoder: Encoder, config: Boosting, seed: int
) -> PipelineModel:
    """Fit the encoder and classifier on ``train_df`` only, with early stopping if a validation share is configured."""
    row_count = train_df.count()
    train_df = materialize_for_training(
        train_df.select(label, *encoder.inputs, "member_id"), row_count
    )
    encoding = encoder.fit(train_df)
    classifier = GBTClassifier(
        featuresCol=VECTOR_COLUMN,
        labelCol=label,
        stepSize=config.learning_rate,
        maxIter=config.max_rounds,
        # Spark limits depth, not leaf count. This depth allows at most max_leaves + 1 leaves.
        maxDepth=int(math.log2(config.max_leaves + 1)),
        minInstancesPerNode=config.min_leaf_rows,
        maxBins=HISTOGRAM_BINS,
        seed=seed,
    )
    if config.validation_share:
        classifier.setParams(
            validationIndicatorCol="watched",
            validationTol=config.learning_rate * config.min_gain,
        )
    encoded_df = encoding.transform(
        train_df.withColumn("watched", _is_validation_row(config.validation_share))
    )
    return PipelineModel([encoding, classifier.fit(encoded_df)])


def _is_validation_row(share: float) -> Column:
    """Flag validation rows by systematic sampling within each partition, starting at its second row.

    Rows are sorted by label and features, so the sample is representative, and neither split is ever empty.
    """
    row_index = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    return F.ceil(row_index * share) > F.ceil((row_index - 1) * share)


def with_score(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add each row's churn probability as ``score``; null if there is no model."""
    if model is None:
        return rows.withColumn("score", F.lit(None).cast("double"))
    return model.transform(rows).select(
        *rows.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def build_archive_entry(
    spark: SparkSession, model: PipelineModel | None, trained_on: date
) -> DataFrame:
    """Build a model archive row with the feature layout and per-slot importances; empty if there is no model."""
    if model is None:
        return create_small_df(spark, [], ARCHIVE_SCHEMA)
    encoding, gbt_model = model.stages
    importances = gbt_model.featureImportances.toArray().tolist()
    entry = (
        trained_on,
        encoding.numeric_inputs,
        list(encoding.categorical_inputs.items()),
        importances,
    )
    return create_small_df(spark, [entry], ARCHIVE_SCHEMA)
