"""Regression tests for the physical plan properties that keep queries efficient on a large attendance log."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from holdfast.operators import audits, cohorts, outreach, panels
from holdfast.plans.ingest import attendance_ingest
from holdfast.plans.inputs import Inputs
from holdfast.settings import DEFAULTS

pytestmark = pytest.mark.usefixtures("like_a_cluster")

DAY = date(2024, 9, 28)


@pytest.fixture
def inputs(spark, tiny_dir):
    return Inputs(spark, tiny_dir, DEFAULTS)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
        return plan

    return explain


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_snapshot_scans_and_shuffles_each_table_once(inputs, plan_of):
    plan = plan_of(inputs.training(DAY))
    assert (steps(plan, "Scan"), steps(plan, "Exchange"), steps(plan, "Window")) == (
        2,
        2,
        0,
    )


def test_timestamp_is_parsed_only_once(inputs, plan_of):
    assert plan_of(inputs.features(DAY)).count("regexp_replace(trim(class_ts") == 1


def test_snapshots_share_scans_and_do_not_shuffle_by_snapshot_date(inputs, plan_of):
    plan = plan_of(inputs.snapshots(DEFAULTS.weekly_dates()))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (2, 3)
    assert not re.search(r"hashpartitioning\([^)]*snapshot_as_of", plan)


def test_cohort_scan_prunes_unused_columns(inputs, plan_of):
    plan = plan_of(cohorts.cohort_matrix(inputs.profiles(DAY)))
    assert steps(plan, "Scan") == 2
    assert (
        "ReadSchema: struct<member_id:string,class_ts:string>" in plan
        and "IsNotNull(member_id)" in plan
    )


def test_contact_list_applies_partial_limit_before_shuffle(inputs, plan_of):
    scored_df = inputs.training(DAY).withColumn("score", F.col("tenure_days") / 1000)
    assert re.search(
        r"row_number\(\), 15, Partial",
        plan_of(outreach.build_contact_lists(scored_df, ["plan_norm"], 15)),
    )


def get_output_row_counts(node):
    """Return the output row count of each node in an executed plan, excluding nodes that read the attendance log."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return get_output_row_counts(node.executedPlan())
    if name.endswith("QueryStage"):
        return get_output_row_counts(node.plan())
    metric = node.metrics().get("numOutputRows")
    children = node.children()
    node_counts = (
        [metric.get().value()]
        if metric.isDefined() and "class_ts#" not in node.output().toString()
        else []
    )
    return node_counts + [
        count
        for i in range(children.size())
        for count in get_output_row_counts(children.apply(i))
    ]


def test_snapshot_intermediate_row_counts_are_bounded_by_slice_and_output_counts(
    inputs,
):
    dates = DEFAULTS.weekly_dates(52)
    num_slices = panels.aggregate_visits_by_slice(
        inputs.checkins, dates, DEFAULTS.activity
    ).count()
    snapshots_df = inputs.snapshots(dates)
    num_rows = len(snapshots_df.collect())
    assert (
        num_rows
        <= max(get_output_row_counts(snapshots_df._jdf.queryExecution().executedPlan()))
        <= max(4 * num_slices, num_rows)
    )


def test_snapshot_date_filter_is_pushed_down_for_typed_and_stored_logs(
    spark, inputs, plan_of, tmp_path
):
    stored_df = attendance_ingest(spark, inputs.folder, store=tmp_path / "store")
    stored_df.write.parquet(str(tmp_path / "typed" / "attendance.parquet"))
    as_of = DAY - timedelta(weeks=9)
    for subdir in ("store", "typed"):
        features_df = Inputs(spark, tmp_path / subdir, DEFAULTS).features(as_of)
        assert re.search(
            r"PushedFilters: .*LessThanOrEqual\(class_ts", plan_of(features_df)
        )
        assert features_df.count() == inputs.features(as_of).count()


def test_duplicate_scan_count_shuffles_by_member_once(inputs, plan_of):
    plan = plan_of(audits.count_duplicate_scans(inputs.checkins, 5))
    assert plan.count("hashpartitioning(member_id") == 1 and steps(plan, "Window") == 0
