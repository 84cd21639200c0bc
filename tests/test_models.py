"""Test models using holdout metrics, save/load round trips and NumPy reference implementations."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from holdfast import Boosting, Store
from holdfast.ml import boosting, explanations, segments, splits
from holdfast.ml.encoding import Encoder
from holdfast.operators.features import MODEL_INPUTS, NUMERIC_INPUTS
from holdfast.plans import contacts, experiments, live, modelling, studios
from holdfast.plans.inputs import Inputs
from holdfast.runtime import create_small_df
from holdfast.settings import DEFAULTS
from holdfast.sources import catalog, models
from tests.support import (
    assert_same_rows,
    average_precision,
    collect_by_member,
    fail_after_writing,
    get_file_mtimes,
    collect_rows,
    run_reference_sql,
)

DAY = date(2024, 9, 28)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def run(spark, small_dir, store):
    return modelling.train_from_raw(Inputs(spark, small_dir, DEFAULTS), None, store)


@pytest.fixture(scope="module")
def scored(run):
    return (
        boosting.with_score(run.rows, run.model)
        .toArrow()
        .to_pandas()
        .set_index("member_id")
    )


def tier(score):
    return (
        "Low"
        if score <= 0.3
        else "Medium" if score <= 0.5 else "High" if score <= 0.7 else "Very High"
    )


def get_top_risk_members(members):
    """Return the 15 highest-risk lapsing members from a pandas DataFrame indexed by ``member_id``."""
    is_paying = members.plan_norm.isin(["Unlimited", "Limited"])
    lapsing = members[is_paying & members.days_since_last_checkin.between(21, 45)]
    return lapsing.sort_values(["score", "member_id"], ascending=[False, True]).head(15)


def read_stored_json(store, table, snapshot_date):
    files = Path(store.path(table.name, snapshot_date)).glob("*.json")
    (record,) = [line for file in files for line in file.read_text().splitlines()]
    return json.loads(record)


@pytest.mark.usefixtures("like_a_cluster")
def test_splits_are_stratified_and_independent_of_row_order_and_partitioning(spark):
    class_sizes = {0: 402, 1: 37, 2: 2, 3: 1}
    members = [
        (f"{label}-{i:03d}", label)
        for label, size in class_sizes.items()
        for i in range(size)
    ]

    def assign_splits(rows, num_partitions, seed=42):
        df = create_small_df(spark, rows, "member_id string, label int").repartition(
            num_partitions
        )
        return collect_by_member(splits.with_split(df, "label", 0.25, seed), "split")

    assignments = assign_splits(members, 1)
    holdout_ids = sorted(
        member_id for member_id, split in assignments.items() if split == "holdout"
    )
    assert Counter(member_id[0] for member_id in holdout_ids) == {
        "0": 101,
        "1": 10,
        "2": 1,
    }
    assert 35 < sum(member_id < "0-201" for member_id in holdout_ids) < 66
    assert (
        assign_splits(members[::-1], 7)
        == assignments
        != assign_splits(members, 1, seed=1)
    )

    folds_df = splits.with_fold(
        create_small_df(spark, members, "member_id string, label int"), "label", 3, 42
    )
    fold_counts = Counter(collect_by_member(folds_df, "label", "fold").values())
    assert [
        sorted(fold_counts[label, fold] for fold in range(3)) for label in (0, 1)
    ] == [[134] * 3, [12, 12, 13]]


def test_encoder_uses_population_stddev_and_ignores_unseen_categories(spark):
    schema = "spread int, constant int, kind string"
    encoder = Encoder(["spread", "constant"], ["kind"]).fit(
        create_small_df(spark, [(1, 5, "b"), (5, 5, "B")], schema)
    )
    test_df = create_small_df(
        spark, [(7, 6, "b"), (None, 5, "unseen"), (3, 5, None)], schema
    )
    encoded_df = test_df.select(
        *(
            expr.alias(name)
            for name, expr in (encoder.z_scores() | encoder.slots()).items()
        )
    )
    assert encoded_df.columns == ["spread", "constant", "kind_B", "kind_b"]
    assert collect_rows(encoded_df) == [
        (2.0, 1.0, False, True),
        (None, 0.0, False, False),
        (0.0, 0.0, False, False),
    ]


def test_model_stores_holdout_metrics_and_outperforms_recency_baseline(
    run, scored, store
):
    holdout = scored[scored.split == "holdout"]
    flagged = holdout[holdout.score >= np.sort(holdout.score)[-(len(holdout) // 5)]]
    assert read_stored_json(store, catalog.MODEL_METADATA, DAY) == {
        "trained_on": "2024-09-28",
        "model_type": "gradient_boosted_trees",
        "n_samples": len(scored),
        "positive_rate": pytest.approx(scored.churned.mean()),
        "holdout_size": len(holdout),
        "pr_auc": pytest.approx(average_precision(holdout.churned, holdout.score)),
        "precision_at_top_share": pytest.approx(flagged.churned.mean()),
        "recall_at_top_share": pytest.approx(
            flagged.churned.sum() / holdout.churned.sum()
        ),
    }
    assert run.outcome.pr_auc > average_precision(
        scored.churned, scored.days_since_last_checkin
    )


def test_scaling_is_fitted_on_training_split_only(run, scored):
    encoder = run.model.stages[0]
    train = scored[scored.split == "train"]
    for name, mean, stddev in encoder.getOrDefault(encoder.scales):
        assert (mean, stddev) == pytest.approx(
            (train[name].mean(), train[name].std(ddof=0))
        )


def test_retrained_and_reloaded_model_produces_identical_scores(
    spark, small_dir, scored
):
    rescored_df = modelling.score_members(spark, small_dir)
    assert collect_by_member(rescored_df, "score") == scored.score.to_dict()
    assert scored.score.between(0, 1).all()


def test_scoring_handles_unseen_category(run):
    scored_df = boosting.with_score(
        run.rows.withColumn("plan_norm", F.lit("Coach/Staff")), run.model
    )
    assert all(
        0 <= score <= 1 for score in collect_by_member(scored_df, "score").values()
    )


def test_training_run_retains_only_required_columns(run):
    assert set(run.rows.columns) == {"member_id", "churned", "split", *MODEL_INPUTS}


def test_feature_importances_cover_all_inputs_and_sum_to_one(spark, small_dir):
    importances = modelling.model_feature_importance(spark, small_dir).collect()
    assert {row.feature for row in importances} == set(MODEL_INPUTS)
    assert [row.position for row in importances] == list(range(1, 8))
    assert importances[0].feature == "days_since_last_checkin"
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_outreach_list_contains_highest_risk_lapsing_members(spark, small_dir, scored):
    outreach_df = contacts.outreach_list(spark, small_dir)
    assert collect_rows(
        outreach_df.select("position", "member_id", "risk_score", "risk_tier")
    ) == [
        (position, member_id, f"{score:.2f}", tier(score))
        for position, (member_id, score) in enumerate(
            get_top_risk_members(scored).score.items(), 1
        )
    ]


def test_streaming_scores_match_batch_scores_after_crash_recovery(
    spark, small_dir, scored, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        fail_after_writing(patch, failing_batch=1)
        live.stream_churn_scoring(spark, small_dir, store=store.root)
    streamed_df = live.stream_churn_scoring(spark, small_dir, store=store.root)
    expected = scored[[*MODEL_INPUTS, "score"]].assign(risk_tier=scored.score.map(tier))
    assert_same_rows(collect_rows(streamed_df), list(expected.itertuples(name=None)))


def test_saved_model_scores_later_snapshot_without_retraining(
    spark, small_dir, tmp_path, monkeypatch, caplog
):
    store = Store(spark, tmp_path)
    trained_on = date(2024, 8, 31)
    modelling.train_and_evaluate(spark, small_dir, as_of=trained_on, store=store.root)
    mtimes_before = get_file_mtimes(tmp_path)
    monkeypatch.delattr(boosting, "fit")

    assert contacts.score_with_saved_model(
        spark, small_dir, as_of="2024-08-24", store=store.root
    ).isEmpty()
    assert "holds no model dated 2024-08-24 or earlier" in caplog.text
    with pytest.raises(FileNotFoundError, match="No complete model"):
        contacts.score_with_saved_model(
            spark, small_dir, model_date="2024-08-24", store=store.root
        )

    members = (
        contacts.score_with_saved_model(spark, small_dir, store=store.root)
        .toPandas()
        .set_index("member_id")
    )
    training_df = Inputs(spark, small_dir, DEFAULTS).training(DAY)
    model = models.load_churn_model(store, trained_on)
    assert dict(members.score) == collect_by_member(
        boosting.with_score(training_df, model), "score"
    )
    assert set(members.model_date) == {trained_on} and set(members.snapshot_date) == {
        DAY
    }
    baseline_pr_auc = average_precision(
        members.churned, members.days_since_last_checkin
    )
    assert average_precision(members.churned, members.score) > baseline_pr_auc
    assert list(members.risk_tier) == list(map(tier, members.score))
    assert list(members.in_top_share) == list(
        members.score >= np.sort(members.score)[-(len(members) // 5)]
    )
    expected = list(enumerate(get_top_risk_members(members).index, 1))
    assert (
        sorted(
            (position, member_id)
            for member_id, position in members.outreach_position.dropna().items()
        )
        == expected
    )
    assert (
        collect_rows(store.get(catalog.OUTREACH, DAY).select("position", "member_id"))
        == expected
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()


def test_shared_model_scores_all_studios_and_is_evaluated_on_holdout_studios(
    spark, small_dir, store
):
    members = studios.export_churn_scoring(
        spark, small_dir, store=store.root
    ).toPandas()
    training = run_reference_sql(small_dir, "export_training_sets").to_pandas()
    join_keys = [
        "folder_id",
        "member_id",
        "plan_norm",
        "days_since_last_checkin",
        "churned",
    ]
    joined = members.merge(training, on=join_keys, validate="1:1")
    assert (
        len(joined) == len(members) == len(training)
        and members.score.between(0, 1).all()
    )
    assert list(joined.split == "unlabelled") == list(
        joined.label_mode == "no-membership-data"
    )
    split_counts = Counter(
        members.groupby("folder_id").split.agg(lambda split: "+".join(set(split)))
    )
    assert (
        len(split_counts) == 3
        and split_counts["holdout"]
        == (split_counts["holdout"] + split_counts["train"]) // 4
    )

    holdout = members[members.split == "holdout"]
    holdout_pr_auc = average_precision(holdout.churned, holdout.score)
    assert holdout_pr_auc >= 0.9 * average_precision(
        holdout.churned, holdout.days_since_last_checkin
    )
    assert read_stored_json(store, catalog.STUDIO_METADATA, DAY)[
        "pr_auc"
    ] == pytest.approx(holdout_pr_auc)
    assert models.load_model(store, models.STUDIO_MODEL, DAY)

    expected = [
        (folder_id, position, member_id)
        for folder_id, studio_members in members.set_index("member_id").groupby(
            "folder_id"
        )
        for position, member_id in enumerate(
            get_top_risk_members(studio_members).index, 1
        )
    ]
    outreach_members = members[["folder_id", "outreach_position", "member_id"]].dropna()
    assert sorted(outreach_members.itertuples(index=False, name=None)) == expected
    assert (
        sorted(row[:3] for row in collect_rows(store.get(catalog.STUDIO_OUTREACH)))
        == expected
    )


def test_recency_has_highest_permutation_importance(spark, small_dir, run):
    result = (
        modelling.permutation_importance(spark, small_dir)
        .toPandas()
        .set_index("feature")
    )
    assert (
        set(result.index) == set(MODEL_INPUTS)
        and result.importance.idxmax() == "days_since_last_checkin"
    )
    assert (
        0.1 < result.importance.max() < run.outcome.pr_auc
        and (result.importance_std >= 0).all()
    )


def test_risk_reasons_list_features_with_positive_contributions(
    spark, small_dir, scored
):
    reasons = modelling.member_risk_reasons(spark, small_dir).toPandas()
    assert set(reasons.member_id) == set(scored.index) and set(reasons.position) == {
        1,
        2,
        3,
    }
    assert (reasons.contribution.dropna() > 0).all()
    assert np.array_equal(reasons.score, scored.score[reasons.member_id])
    top_reasons = reasons[(reasons.position == 1) & (reasons.risk_tier == "Very High")]
    assert (top_reasons.feature == "days_since_last_checkin").mean() > 0.9


def test_tuning_with_default_candidates_outperforms_recency_baseline(
    spark, small_dir, scored
):
    cv_results = experiments.cross_validated_tuning(spark, small_dir).collect()
    assert [row[:5] for row in cv_results] == [
        (1, 0.1, 100, 31, 20),
        (2, 0.08, 250, 15, 5),
        (3, 0.05, 350, 31, 20),
    ]
    (best,) = [row for row in cv_results if row.is_best]
    assert best.cv_average_precision == max(
        row.cv_average_precision for row in cv_results
    )
    assert best.holdout_pr_auc > average_precision(
        scored.churned, scored.days_since_last_checkin
    )


def test_feature_attributions_sum_to_score_minus_baseline(run, scored):
    baseline = explanations.compute_typical_member(run.rows.where("churned = 0"))
    attributions = explanations.compute_feature_attributions(
        run.model, run.rows, baseline
    ).toPandas()
    attributions = attributions.set_index("member_id").loc[scored.index]
    assert np.array_equal(attributions.score, scored.score)
    assert np.allclose(
        attributions.filter(like="effect_").sum(axis=1),
        attributions.score - attributions.typical_score,
    )


def test_tuning_selects_best_mean_cv_score_and_saves_refitted_model(
    spark, tiny_dir, store
):
    candidates = (
        Boosting(max_rounds=1, min_leaf_rows=1000),
        Boosting(max_rounds=3, min_leaf_rows=5),
    )
    cv_results_df = experiments.cross_validated_tuning(
        spark, tiny_dir, candidates=candidates, store=store.root
    )
    stump, ensemble = cv_results_df.collect()
    assert (
        stump.is_best,
        stump.holdout_pr_auc,
        ensemble.is_best,
        len(ensemble.fold_scores),
    ) == (False, None, True, 3)
    assert ensemble.cv_average_precision == pytest.approx(np.mean(ensemble.fold_scores))
    assert ensemble.holdout_pr_auc > stump.cv_average_precision
    assert (
        read_stored_json(store, catalog.TUNED_METADATA, DAY)["best_params"][
            "min_leaf_rows"
        ]
        == 5
    )
    assert (
        models.load_model(store, models.TUNED_MODEL, DAY)
        .stages[1]
        .getMinInstancesPerNode()
        == 5
    )


def test_basic_and_wide_feature_sets_outperform_random_baseline(
    spark, small_dir, store
):
    labels = run_reference_sql(small_dir, "forward_churn_labels").to_pandas()
    results = experiments.wide_feature_model(
        spark, small_dir, store=store.root
    ).collect()
    assert [(row.feature_set, row.n_features) for row in results] == [
        ("basic", 7),
        ("wide", 32),
    ]
    for row in results:
        assert (row.n_samples, row.positive_rate) == (
            len(labels),
            pytest.approx(labels.will_churn.mean()),
        )
        assert row.pr_auc > row.positive_rate
    metadata = read_stored_json(store, catalog.WIDE_METADATA, date(2024, 8, 31))
    assert (len(metadata["features"]), len(metadata["categorical_features"])) == (28, 4)


def test_logistic_coefficients_match_newtons_method(spark, awkward_dir):
    training = run_reference_sql(awkward_dir, "training_set").to_pandas()
    numeric_features = training[list(NUMERIC_INPUTS)]
    design_matrix = (
        (numeric_features - numeric_features.mean()) / numeric_features.std(ddof=0)
    ).assign(
        plan_limited=training.plan_norm == "Limited",
        plan_unlimited=training.plan_norm == "Unlimited",
        intercept=1,
    )
    x = design_matrix.to_numpy(float)
    y = training.churned.to_numpy()
    weights = np.zeros(8)
    l2_penalty = np.diag([0.01] * 7 + [0])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * probabilities * (1 - probabilities) @ x / len(y) + l2_penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - y) / len(y) + l2_penalty @ weights
        )
    actual = {
        row.term: row.coefficient
        for row in experiments.logistic_churn_baseline(spark, awkward_dir).collect()
    }
    assert actual == pytest.approx(
        dict(zip(design_matrix.columns, weights, strict=True)), abs=1e-4
    )


def test_segments_have_low_inertia_and_are_numbered_by_size(spark, small_dir, store):
    segmented = (
        experiments.member_segments(spark, small_dir, store=store.root)
        .toPandas()
        .set_index("member_id")
    )
    log_features = np.log1p(
        run_reference_sql(small_dir, "training_set")
        .to_pandas()
        .set_index("member_id")[list(NUMERIC_INPUTS)]
    )
    points = ((log_features - log_features.mean()) / log_features.std(ddof=0)).loc[
        segmented.index
    ]
    distances = np.linalg.norm(
        points.to_numpy()[:, None]
        - points.groupby(segmented.segment).mean().to_numpy(),
        axis=2,
    )

    assert np.allclose(
        distances[np.arange(len(segmented)), segmented.segment], segmented.distance
    )
    assert (distances.argmin(axis=1) == segmented.segment).mean() >= 0.98
    assert (segmented.distance**2).sum() <= 0.35 * (points**2).to_numpy().sum()
    sizes = list(segmented.groupby("segment").size())
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    profiles_df = spark.read.parquet(store.path("segment_profiles", DAY)).orderBy(
        "segment"
    )
    assert [row.members for row in profiles_df.collect()] == sizes


def test_each_distinct_point_gets_own_segment_when_fewer_than_k(spark):
    rows = [("b", 1), ("a", 9), ("c", 4), ("d", 4)]
    feature_cols = dict.fromkeys(NUMERIC_INPUTS, F.col("value"))
    members_df = create_small_df(
        spark, rows, "member_id string, value int"
    ).withColumns(feature_cols)
    result_df = segments.with_segment(members_df, 5, 42)
    assert collect_by_member(result_df, "segment", "distance") == {
        "c": (0, 0),
        "d": (0, 0),
        "a": (1, 0),
        "b": (2, 0),
    }


def test_skipped_fit_invalidates_existing_model_for_same_date(
    spark, tiny_dir, run, tmp_path
):
    store = Store(spark, tmp_path)
    models.save_model(store, models.CHURN_MODEL, run.model, DAY)
    single_class_df = (
        Inputs(spark, tiny_dir, DEFAULTS).training(DAY).where("churned = 0")
    )
    rerun = modelling.train(store, single_class_df, DAY, replace(DEFAULTS, seed=1))
    assert rerun.metadata.first()[3:] == (0.0, None, None, None, None)
    assert models.load_churn_model(store, DAY) is None and store.dates(
        catalog.TRAINING
    ) == [DAY]
