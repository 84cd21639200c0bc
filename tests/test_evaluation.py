"""Tests for ranking metrics, bootstrap confidence intervals and score calibration."""

from collections import defaultdict

import numpy as np
import pytest

from holdfast.operators import bootstrap, evaluation
from holdfast.plans import scoring
from holdfast.runtime import create_small_df
from tests.support import (
    assert_same_rows,
    average_precision,
    collect_rows,
    run_reference_sql,
)


def create_scores_df(spark, **groups):
    rows = [
        (name, float(score), int(label))
        for name, pairs in groups.items()
        for score, label in pairs
    ]
    return create_small_df(spark, rows, "name string, score double, churned bigint")


def test_tied_scores_are_flagged_together_and_can_exceed_top_k(spark):
    tied = zip(
        [0.9, 0.8, 0.8, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05],
        [1, 0, 1, 0, 1, 0, 0, 1, 0, 0],
        strict=True,
    )
    metrics_df = evaluation.evaluate(
        create_scores_df(spark, tied=tied, nobody=[(0.0, 0), (-0.0, 0)], one=[(-3, 1)]),
        ["name"],
        0.2,
    )
    assert_same_rows(
        collect_rows(
            metrics_df.select("name", "top_k", "cutoff", "flagged", *evaluation.METRICS)
        ),
        [
            ("tied", 2, 0.8, 3, (1 + 2 / 3 + 3 / 5 + 4 / 8) / 4, 2 / 3, 1 / 2),
            ("nobody", 1, 0.0, 2, 0.0, 0.0, 0.0),
            ("one", 1, -3.0, 1, 1.0, 1.0, 1.0),
        ],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_blockwise_bootstrap_is_deterministic_and_matches_reference_distribution(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(500) < 0.4).astype(int)
    scores = np.round(labels * 0.25 + rng.random(500), 2)
    sample_indices = (rng.integers(500, size=500) for _ in range(2000))
    expected = [
        average_precision(labels[indices], scores[indices])
        for indices in sample_indices
    ]

    def resample(num_partitions):
        scores_df = create_scores_df(
            spark, all=zip(scores, labels, strict=True)
        ).repartition(num_partitions)
        curve_df = evaluation.threshold_curve(scores_df, ["name"])
        return sorted(
            collect_rows(
                bootstrap.resampled_average_precision(
                    curve_df, "name", 2000, seed=42, block_steps=16
                )
            )
        )

    resampled = resample(1)
    assert resampled == resample(7)
    percentiles = [2.5, 50, 97.5]
    assert np.percentile([row[2] for row in resampled], percentiles) == pytest.approx(
        np.percentile(expected, percentiles), abs=0.008
    )


def test_confidence_intervals_contain_exact_pr_auc(spark, awkward_dir):
    exact = {
        day: (member_count, pr_auc)
        for day, member_count, _, pr_auc in collect_rows(
            run_reference_sql(awkward_dir, "average_precision")
        )
    }
    intervals = scoring.bootstrap_pr_auc_interval(spark, awkward_dir).collect()
    assert len(intervals) == len(exact)
    for row in intervals:
        assert (row.members, row.pr_auc) == pytest.approx(
            exact[row.scored_on]
        ) and row.resamples == 200
        assert 0 <= row.ci_low <= row.pr_auc <= row.ci_high <= 1


def pool_adjacent_violators(score_counts):
    blocks = []
    for observations, positives in score_counts:
        block = np.array([1, observations, positives])
        while blocks and blocks[-1][2] * block[1] >= block[2] * blocks[-1][1]:
            block += blocks.pop()
        blocks.append(block)
    return [
        float(positives / observations)
        for length, observations, positives in blocks
        for _ in range(length)
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_calibration_matches_sequential_isotonic_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels_by_score = defaultdict(list)
    for _, _, score, label in collect_rows(
        run_reference_sql(data_dir, "labelled_scores")
    ):
        labels_by_score[score].append(label)
    score_counts = [
        (score, len(labels), sum(labels))
        for score, labels in sorted(labels_by_score.items())
    ]
    rates = pool_adjacent_violators(row[1:] for row in score_counts)
    expected = [(*row, rate) for row, rate in zip(score_counts, rates, strict=True)]
    assert_same_rows(collect_rows(scoring.score_calibration(spark, data_dir)), expected)
