"""Tests for the model and its explanations on synthetic data where churn depends only on recency."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast import Boosting
from holdfast.ml import boosting, explanations
from holdfast.operators.features import NUMERIC_INPUTS
from holdfast.runtime import materialize
from tests.support import collect_by_member


@pytest.fixture(scope="module")
def members(spark):
    recency = (F.col("id") % 60).alias("days_since_last_checkin")
    constant_features = {
        **dict.fromkeys(NUMERIC_INPUTS[1:], F.lit(3)),
        "tenure_bucket": F.lit("any"),
        "plan_norm": F.lit("any"),
    }
    df = (
        spark.range(600)
        .select(F.col("id").cast("string").alias("member_id"), recency)
        .withColumns(constant_features)
    )
    return materialize(
        df.withColumn("churned", (F.col("days_since_last_checkin") >= 40).cast("long"))
    )


@pytest.fixture(scope="module")
def model(members):
    return boosting.fit(
        members,
        "churned",
        boosting.build_default_encoder(),
        Boosting(max_rounds=4, validation_share=0),
        42,
    )


def test_trains_all_trees_without_early_stopping(model):
    assert model.stages[1].getNumTrees == 4


def test_early_stopping_triggers_on_noise_but_not_signal(members):
    signal_model = boosting.fit(
        members,
        "churned",
        boosting.build_default_encoder(),
        Boosting(max_rounds=12),
        42,
    )
    assert signal_model.stages[1].getNumTrees == 12
    noise_df = members.withColumn("churned", F.pmod(F.xxhash64("member_id"), 2))
    assert (
        boosting.fit(
            noise_df, "churned", boosting.build_default_encoder(), Boosting(), 42
        )
        .stages[1]
        .getNumTrees
        < 10
    )


def test_only_recency_has_nonzero_permutation_importance(members, model):
    varied_tenure_df = members.withColumn("tenure_days", F.xxhash64("member_id") % 100)
    importances = {
        row.feature: row
        for row in explanations.compute_permutation_importance(
            model, varied_tenure_df, 1.0, 5, 42
        ).collect()
    }
    recency = importances.pop("days_since_last_checkin")
    assert len(set(recency.shuffled_pr_auc)) > 1 and np.allclose(
        recency.shuffled_pr_auc, 1 / 3, atol=0.08
    )
    assert recency.importance == pytest.approx(1 - np.mean(recency.shuffled_pr_auc))
    assert recency.importance_std == pytest.approx(np.std(recency.shuffled_pr_auc))
    assert [
        (row.repeats, row.importance, row.importance_std)
        for row in importances.values()
    ] == [(5, 0, 0)] * 6


def test_top_reasons_include_only_recency(members, model):
    baseline = explanations.compute_typical_member(members.filter("churned = 0"))
    reasons_df = explanations.top_reasons(
        explanations.compute_feature_attributions(model, members, baseline), baseline, 3
    )
    reason_by_member = collect_by_member(reasons_df, "reason")
    assert len(reason_by_member) == 600 and reason_by_member["5"] is None
    assert (
        reason_by_member["50"] == "Days since the last visit: 50 (members who stay: 19)"
    )
