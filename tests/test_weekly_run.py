"""The weekly pipeline resumes from its first incomplete stage."""

from datetime import date
from pathlib import Path

from holdfast import Store, feature_snapshot, read_report, weekly_retention_run
from holdfast.plans.inputs import Inputs
from holdfast.plans.weekly import STAGES, WeeklyAttempt
from holdfast.settings import DEFAULTS
from holdfast.sources import catalog
from tests.support import (
    assert_matches_reference_sql,
    at,
    collect_by_member,
    get_file_mtimes,
    collect_rows,
    run_reference_sql,
    write_tables,
)

DAY = date(2024, 9, 28)


def test_retries_resume_from_first_incomplete_stage(spark, tiny_dir, tmp_path):
    store = Store(spark, tmp_path)

    def run_and_get_attempts(**options):
        summary_df = weekly_retention_run(spark, tiny_dir, store=store.root, **options)
        attempt_by_stage = dict(collect_rows(summary_df.select("stage", "attempt")))
        return [
            attempt_by_stage[stage] for stage in STAGES if stage in attempt_by_stage
        ]

    feature_snapshot(spark, tiny_dir, as_of="2024-08-31", store=store.root)
    other_snapshot_mtimes = get_file_mtimes(tmp_path)
    assert run_and_get_attempts(stop_after="training_set") == [1] * 5

    # An incomplete output is rebuilt along with all later stages, even if the run is interrupted again.
    Path(store.path(catalog.COHORTS.name, DAY), "_SUCCESS").unlink()
    assert run_and_get_attempts(stop_after="cohort_retention") == [1, 1, 1, 2]
    assert run_and_get_attempts() == [1, 1, 1, 2, 3, 3, 3, 3]

    completed_mtimes = get_file_mtimes(tmp_path)
    assert run_and_get_attempts() == [1, 1, 1, 2, 3, 3, 3, 3]
    assert (
        get_file_mtimes(tmp_path) == completed_mtimes
        and other_snapshot_mtimes.items() < completed_mtimes.items()
    )

    report = read_report(store)
    assert (
        report.snapshot_date == DAY and report.figures.where("value IS NULL").isEmpty()
    )
    assert report.churn_factors.rows.count() == 5 and not report.outreach.rows.isEmpty()


def test_second_attempt_completes_and_reports_row_counts_for_all_stages(
    spark, tiny_dir, tmp_path
):
    weekly_retention_run(spark, tiny_dir, stop_after="training_set", store=tmp_path)
    summary_df = weekly_retention_run(spark, tiny_dir, store=tmp_path)

    training_pdf = run_reference_sql(tiny_dir, "training_set").to_pandas()
    is_lapsing = training_pdf.plan_norm.isin(
        ["Unlimited", "Limited"]
    ) & training_pdf.days_since_last_checkin.between(21, 45)
    assert collect_rows(summary_df) == [
        *(
            (stage, DAY, len(run_reference_sql(tiny_dir, stage)), 1)
            for stage in list(STAGES)[:5]
        ),
        ("train_and_evaluate", DAY, 1, 2),
        ("model_feature_importance", DAY, 7, 2),
        ("outreach_list", DAY, min(is_lapsing.sum(), 15), 2),
    ]


def test_roster_snapshot_and_cohorts_share_one_checkin_scan(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, tmp_path)
    attempt = WeeklyAttempt(Inputs(spark, awkward_dir, DEFAULTS), store)
    attempt.run(stop_after="roster_ingest")
    part_files = list(Path(store.path(catalog.CHECKINS.name, DAY)).glob("*.parquet"))
    for path in part_files:
        path.write_text("Damage made up for the test: reading this file would fail.")
    assert part_files

    attempt.run(stop_after="cohort_retention")
    for stage in ("roster_ingest", "feature_snapshot", "cohort_retention"):
        assert_matches_reference_sql(store.get(STAGES[stage], DAY), awkward_dir, stage)


def test_join_dates_use_full_checkin_history_and_are_reused_after_restart(
    spark, tmp_path
):
    # Synthetic rows with duplicates, missing IDs and timestamps, and a first check-in after the snapshot date.
    checkins = [
        ("A", "2024-09-02"),
        ("A", "2024-09-02"),
        ("B", "2024-09-30"),
        ("C", None),
        (None, "2024-09-01"),
    ]
    received_at = at("2024-09-30")
    data_dir = write_tables(
        tmp_path / "data",
        attendance=[(*checkin, None, received_at) for checkin in checkins],
        memberships=[
            (member, *[None] * 7, received_at)
            for member in ("A", "A", "B", "C", "", None)
        ],
    )
    store = Store(spark, tmp_path / "store")
    for stage in ("roster_ingest", "cohort_retention"):
        weekly_retention_run(spark, data_dir, stop_after=stage, store=store.root)

    join_dates = collect_by_member(store.get(catalog.ROSTER, DAY), "member_since")
    assert join_dates == {"A": at("2024-09-02"), "B": at("2024-09-30"), "C": None}
    assert collect_by_member(store.get(catalog.FEATURES, DAY), "lifetime_attend") == {
        "A": 2
    }
    assert collect_rows(store.get(catalog.COHORTS, DAY)) == [
        ("2024-09", "2024-09", 1, 2, 0.5, 0)
    ]
