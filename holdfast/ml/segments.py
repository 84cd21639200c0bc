"""Engagement segmentation using k-means on recency, frequency and tenure."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.ml.boosting import materialize_for_training
from holdfast.ml.encoding import VECTOR_COLUMN, Encoder
from holdfast.operators.features import NUMERIC_INPUTS
from holdfast.runtime import run_concurrently, materialize, create_small_df

NUM_INITIALIZATIONS = 3


def with_segment(members_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add ``segment``, numbered from 0 by descending size, and the ``distance`` to the segment's centroid.

    Features are log-transformed and standardised so that an outlier such as a shared account does not form its
    own segment. Members with identical features are clustered as one weighted point. ``members_df`` should
    already be materialized.
    """
    log_features = {f"log_{name}": F.log1p(name) for name in NUMERIC_INPUTS}
    log_df = members_df.withColumns(log_features)
    scaled_df = log_df.withColumn(
        "point", F.array(*Encoder(log_features).fit(log_df).z_scores().values())
    ).drop(*log_features)
    clustered_df = _with_cluster(scaled_df, num_segments, seed)

    dims = range(len(NUMERIC_INPUTS))
    centroid_expr = F.array(*(F.avg(F.col("point")[dim]) for dim in dims))
    clusters = (
        clustered_df.groupBy("cluster")
        .agg(-F.count("*"), F.min("member_id"), centroid_expr)
        .collect()
    )
    clusters_by_size = sorted(clusters, key=lambda row: row[1:3])
    segments_df = create_small_df(
        members_df.sparkSession,
        [
            (cluster, segment_id, centroid)
            for segment_id, (cluster, _, _, centroid) in enumerate(clusters_by_size)
        ],
        "cluster string, segment bigint, centre array<double>",
    )
    distance = F.sqrt(
        sum((F.col("point")[dim] - F.col("centre")[dim]) ** 2 for dim in dims)
    )
    segmented_df = clustered_df.join(
        F.broadcast(segments_df), "cluster"
    )  # Broadcasts at most `num_segments` rows
    return segmented_df.select(
        *members_df.columns, "segment", distance.alias("distance")
    )


def _with_cluster(scaled_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    points_df = materialize(
        scaled_df.groupBy("point").agg(
            F.min("member_id").alias("member_id"), F.count("*").alias("weight")
        )
    )
    num_distinct_points = points_df.count()
    if num_distinct_points <= num_clusters:
        return scaled_df.withColumn("cluster", F.col("point").cast("string"))

    vector = array_to_vector(F.col("point"))
    training_df = materialize_for_training(points_df, num_distinct_points).withColumn(
        VECTOR_COLUMN, vector
    )
    estimators = (
        KMeans(
            k=num_clusters,
            seed=seed + offset,
            featuresCol=VECTOR_COLUMN,
            weightCol="weight",
            maxIter=100,
            tol=5e-3,
        )
        for offset in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        scaled_df.sparkSession,
        *(partial(estimator.fit, training_df) for estimator in estimators),
    )
    # A run can converge with an empty cluster or to a poor local optimum, so select the model with the most
    # non-empty clusters and break ties by lowest training cost.
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(scaled_df.withColumn(VECTOR_COLUMN, vector)).withColumn(
        "cluster", F.col("prediction").cast("string")
    )


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the size, feature means and churn rate of each segment."""
    means = (F.avg(name).alias(f"mean_{name}") for name in NUMERIC_INPUTS)
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("members"), *means, F.avg("churned").alias("churn_rate")
    )
