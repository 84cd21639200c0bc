"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators import sketches
from holdfast.plans import estimates, sql
from tests.support import run_query, collect_rows, run_reference_sql


@pytest.fixture(params=["awkward_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_cohort_retention_per_month_and_quarter(spark, folder):
    roster = collect_rows(
        run_reference_sql(folder, "roster").select(["member_id", "member_since"])
    )
    cohort_by_member = {
        member_id: f"{member_since:%Y-%m}"
        for member_id, member_since in roster
        if member_since
    }
    active_members = defaultdict(set)
    for member_id, ts in collect_rows(
        run_reference_sql(folder, "counted").select(["member_id", "class_ts"])
    ):
        for period in (
            (f"{ts:%Y-%m}", f"{ts.year}-Q{(ts.month + 2) // 3}")
            if member_id in cohort_by_member
            else ()
        ):
            active_members[cohort_by_member[member_id], period].add(member_id)

    rows = estimates.approx_cohort_retention(spark, folder).collect()
    assert sorted((row.cohort_month, row.period) for row in rows) == sorted(
        active_members
    )
    for cohort, period, total, estimate, rate in rows:
        assert (
            total == list(cohort_by_member.values()).count(cohort)
            and rate == estimate / total <= 1
        )
        assert is_near(estimate, len(active_members[cohort, period]))


def test_rolling_active_members(spark, folder):
    exact = sorted(
        collect_rows(
            run_reference_sql(folder, "rolling_active_members").drop(
                ["active_1d", "checkins_28d"]
            )
        )
    )
    estimated = sorted(
        collect_rows(estimates.approx_rolling_active_members(spark, folder))
    )
    for (day, *counts), (exact_day, *exact_counts) in zip(
        estimated, exact, strict=True
    ):
        assert day == exact_day and all(map(is_near, counts, exact_counts))


def test_top_share_cutoff(spark, folder):
    scores_by_day = (
        run_reference_sql(folder, "scores").to_pandas().groupby("scored_on")["score"]
    )
    cutoffs = estimates.approx_top_share_cutoff(spark, folder).collect()
    assert len(cutoffs) == scores_by_day.ngroups
    for day, member_count, top_k, cutoff, flagged_count in cutoffs:
        values = scores_by_day.get_group(day).to_numpy()
        tolerance = 0.001 * member_count + 1
        assert (member_count, top_k, flagged_count) == (
            len(values),
            max(len(values) // 5, 1),
            (values >= cutoff).sum(),
        )
        assert (
            cutoff in values
            and flagged_count >= top_k - tolerance
            and (values > cutoff).sum() <= top_k + tolerance
        )


def test_feature_quantiles(spark, folder):
    by_plan = (
        run_reference_sql(folder, "feature_snapshot").to_pandas().groupby("plan_norm")
    )
    quantiles = estimates.approx_feature_quantiles(spark, folder).collect()
    assert len(quantiles) == by_plan.ngroups * 5 * 6
    for plan, feature, percentile, member_count, value in quantiles:
        values = by_plan.get_group(plan)[feature].to_numpy()
        rank = member_count * percentile / 100
        tolerance = 0.005 * member_count + 1
        assert member_count == len(values) and value in values
        assert (values <= value).sum() >= rank - tolerance and (
            values < value
        ).sum() <= rank + tolerance


def test_heavy_hitter_accounts(spark, folder):
    exact = run_query(
        folder,
        f"""SELECT year(class_ts) || '-Q' || quarter(class_ts) AS period, member_id, count(*) AS own,
            (sum(count(*)) OVER (PARTITION BY period))::BIGINT AS everyone
        FROM ({sql.load_statement("attendance_ingest")}) GROUP BY period, member_id""",
    )
    heavy_hitters = {
        row[:2]: row[2:4]
        for row in collect_rows(estimates.approx_heavy_accounts(spark, folder))
    }
    for quarter, member_id, exact_count, exact_total in collect_rows(exact):
        if (quarter, member_id) in heavy_hitters:
            total, estimate = heavy_hitters.pop((quarter, member_id))
            assert (
                total == exact_total
                and exact_count >= 0.008 * exact_total
                and abs(estimate - exact_count) <= 0.002 * exact_total
            )
        else:
            assert exact_count < 0.01 * exact_total
    assert not heavy_hitters


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    member_id = (
        F.when(bucket < 333, "third")
        .when(bucket < 343, "one percent")
        .when(bucket < 350, "too few")
    )
    checkins_df = spark.range(400_000, numPartitions=5).select(
        member_id.otherwise(F.col("id").cast("string")).alias("member_id"),
        F.expr("TIMESTAMP_NTZ '2024-02-01' AS class_ts"),
    )
    shares = {
        row.member_id: row.share_estimate
        for row in sketches.estimate_heavy_hitters(checkins_df, 0.01).collect()
    }
    assert sorted(shares) == ["one percent", "third"]
    assert np.allclose(
        [shares["one percent"], shares["third"]], [0.01, 0.333], atol=0.002
    )
