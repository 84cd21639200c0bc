"""Logistic regression churn model, used as an interpretable baseline for the tree models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.plan_names import LIMITED, UNLIMITED
from holdfast.ml.boosting import materialize_for_training
from holdfast.ml.encoding import VECTOR_COLUMN, Encoder
from holdfast.operators.features import NUMERIC_INPUTS
from holdfast.operators.labels import count_labels
from holdfast.runtime import materialize, create_small_df


def churn_coefficients(training_df: DataFrame, l2_penalty: float) -> DataFrame:
    """Return coefficients and odds ratios for the standardised numeric features, two plan flags and the intercept.

    The fit minimises the mean log loss plus ``l2_penalty`` times the sum of squared coefficients, excluding the
    intercept. The result is empty unless both classes are present.
    """
    df = materialize(
        training_df.select("member_id", "churned", "plan_norm", *NUMERIC_INPUTS)
    )
    label_counts = count_labels(df)
    coefficients = (
        _fit(materialize_for_training(df, label_counts.rows), l2_penalty)
        if label_counts.smaller_class
        else {}
    )
    terms_df = create_small_df(
        training_df.sparkSession,
        coefficients.items(),
        "term string, coefficient double",
    )
    return terms_df.withColumn("odds_ratio", F.exp("coefficient"))


def _fit(df: DataFrame, l2_penalty: float) -> dict[str, float]:
    plan_flags = {
        f"plan_{plan.lower()}": (F.col("plan_norm") == plan).cast("double")
        for plan in (LIMITED, UNLIMITED)
    }
    terms = {**Encoder(NUMERIC_INPUTS).fit(df).z_scores(), **plan_flags}
    estimator = LogisticRegression(
        featuresCol=VECTOR_COLUMN,
        labelCol="churned",
        regParam=2 * l2_penalty,  # Spark scales the squared L2 norm by 1/2
        standardization=False,
        tol=1e-12,
        maxIter=300,
    )
    model = estimator.fit(
        df.select(
            "churned", array_to_vector(F.array(*terms.values())).alias(VECTOR_COLUMN)
        )
    )
    return {
        **dict(zip(terms, model.coefficients.toArray().tolist(), strict=True)),
        "intercept": model.intercept,
    }
