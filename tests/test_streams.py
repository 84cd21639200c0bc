"""Streams and merges give the batch result whatever the arrival order, and wherever they are interrupted."""

import random
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from holdfast import Store, runtime
from holdfast.cli import discover_jobs
from holdfast.operators.roster import first_checkins
from holdfast.plans import live
from holdfast.plans.inputs import Inputs
from holdfast.runtime import run_concurrently, materialize
from holdfast.settings import DEFAULTS
from holdfast.streaming import alerts, counts, ingest, members, merges
from holdfast.streaming.runner import (
    process_available,
    read_landing_stream,
    get_checkpoint_dir,
)
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    fail_after_writing,
    get_file_mtimes,
    run_query,
    collect_rows,
    run_reference_sql,
    write_tables,
)

DAY = DEFAULTS.snapshot_cap

# For each job: how to build it from a store and the inputs, and the tables that it streams.
STREAMS = {
    "stream_member_features": (
        lambda store, _: members.MemberFeatures(store, DAY, DEFAULTS),
        ["attendance"],
    ),
    "stream_latest_risk": (
        lambda store, _: members.LatestRisk(store),
        ["external_scores"],
    ),
    "stream_daily_attendance": (
        lambda store, _: counts.DailyAttendance(store, DEFAULTS),
        ["attendance"],
    ),
    "stream_cohort_retention": (
        lambda store, inputs: counts.CohortRetention(
            store, materialize(inputs.roster), DEFAULTS
        ),
        ["attendance"],
    ),
    "stream_inactivity_alerts": (
        lambda store, _: alerts.InactivityAlerts(store, DAY, DEFAULTS),
        ["attendance"],
    ),
    "stream_at_risk_returns": (
        lambda store, _: alerts.AtRiskReturns(store, DEFAULTS),
        ["external_scores", "attendance"],
    ),
    "stream_roster_upsert": (
        lambda store, inputs: ingest.RosterStream(
            store, first_checkins(inputs.checkins), DEFAULTS
        ),
        ["memberships"],
    ),
}


class LandingZone:
    """A folder into which deliveries are dropped, and a way to let a job catch up with it."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        self.store = Store(spark, folder / "store")

    def land(self, table, rows):
        self.deliveries += 1
        write_tables(self.folder / table / str(self.deliveries), **{table: rows})

    def run(self, job, *tables):
        process_available(
            job.writers(
                *(
                    read_landing_stream(self.spark, str(self.folder / table), table)
                    for table in tables
                )
            )
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_arrival_and_a_crash_change_nothing(
    spark, awkward_dir, landing, monkeypatch, name
):
    build, tables = STREAMS[name]
    new_job = partial(build, landing.store, Inputs(spark, awkward_dir, DEFAULTS))
    rows = {
        table: collect_rows(run_query(awkward_dir, f"SELECT * FROM {table}"))
        for table in tables
    }
    for number in range(3):
        for table in tables:
            landing.land(table, rows[table][number::3])
        if number == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped on purpose"
            ):
                fail_after_writing(patch, failing_batch=1)
                landing.run(new_job(), *tables)
        else:
            landing.run(new_job(), *tables)
    assert_matches_reference_sql(new_job().read(), awkward_dir, name)


def test_ingest_quarantines_rows_unchanged_and_a_second_replay_adds_nothing(
    spark, awkward_dir, landing
):
    for _ in range(2):
        landed = live.stream_checkin_ingest(
            spark, awkward_dir, store=landing.store.root
        )
    assert_matches_reference_sql(landed, awkward_dir, "stream_checkin_ingest")
    quarantine = collect_rows(
        ingest.CheckinIngest(landing.store, DEFAULTS).rows(ingest.QUARANTINE)
    )
    assert {row[:-1] for row in quarantine} < set(
        collect_rows(run_query(awkward_dir, "SELECT * FROM attendance"))
    )
    assert {row[-1] for row in quarantine} == {"no_member_id", "unreadable_time"}


def test_daily_counts_and_late_rows_come_from_one_read_of_a_batch(spark, landing):
    # Check-ins made up for the test: copies, missing values and an unreadable time.
    on_time = ("A", "2024-09-02 06:00:00", "Row", at("2024-09-09 06:00:00"))
    late = ("B", "2024-09-02 06:00:00", "ROW", at("2024-09-09 06:00:01"))
    dropped = [
        (None, *on_time[1:]),
        ("", *on_time[1:]),
        ("C", None, *on_time[2:]),
        ("C", "soon", *on_time[2:]),
    ]
    rows = [on_time, on_time, late, late, ("D", "2024-09-03", None, None), *dropped]
    landing.land("attendance", rows)

    job = counts.DailyAttendance(landing.store, DEFAULTS)
    rows_read = 0
    for writer in job.writers(
        read_landing_stream(spark, str(landing.folder / "attendance"), "attendance")
    ):
        stream = writer.trigger(availableNow=True).start()
        stream.awaitTermination()
        rows_read += sum(progress.numInputRows for progress in stream.recentProgress)
    landing.land("attendance", dropped)
    landing.run(job, "attendance")

    assert sorted(collect_rows(job.read())) == [
        (date(2024, 9, 2), "row", 2, 1, 2),
        (date(2024, 9, 3), "crossfit", 0, 0, 0),
    ]
    assert (
        collect_rows(job.late.read().drop("batch"))
        == [("B", at(late[1]), *late[2:])] * 2
    )
    assert rows_read == len(rows)


def test_late_rows_that_have_their_own_query_catch_up_with_the_counts(spark, landing):
    Path(get_checkpoint_dir(landing.store, counts.LATE_CHECKINS.name)).mkdir(
        parents=True
    )
    landing.land("attendance", [("A", "2024-09-02", "Row", at("2024-09-20"))])
    job = counts.DailyAttendance(landing.store, DEFAULTS)
    counting, _ = job.writers(
        read_landing_stream(spark, str(landing.folder / "attendance"), "attendance")
    )
    process_available([counting])
    assert job.late.last_batch() == -1

    landing.run(job, "attendance")
    assert collect_rows(job.read()) == [(date(2024, 9, 2), "row", 0, 0, 1)]
    assert collect_rows(job.late.read()) == [
        ("A", at("2024-09-02"), "Row", at("2024-09-20"), 0)
    ]


def test_an_alert_is_raised_closed_split_and_withdrawn(landing):
    job = alerts.InactivityAlerts(landing.store, DAY, DEFAULTS)

    def alerts_after(*times):
        landing.land(
            "attendance", [("A", time, None, at("2024-09-27")) for time in times]
        )
        landing.run(job, "attendance")
        return sorted(collect_rows(job.read().select("last_checkin", "returned_at")))

    assert alerts_after("2024-08-10") == [(at("2024-08-10"), None)]
    assert alerts_after("2024-09-20") == [(at("2024-08-10"), at("2024-09-20"))]
    assert alerts_after("2024-08-24") == [
        (at("2024-08-10"), at("2024-08-24")),
        (at("2024-08-24"), at("2024-09-20")),
    ]
    assert alerts_after("2024-08-23 23:59:59", "2024-09-06 00:00:01") == []
    later = alerts.InactivityAlerts(landing.store, date(2024, 10, 4), DEFAULTS)
    assert collect_rows(later.read()) == [
        ("A", at("2024-09-20"), at("2024-10-04"), None)
    ]


@pytest.mark.parametrize("member_count", [300, 1200])
def test_more_returns_take_more_tasks_and_not_larger_ones(
    landing, monkeypatch, member_count
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    ids = [f"M{number}" for number in range(member_count)]
    scored_on = date(2024, 9, 1)
    times = ["2024-09-02 06:00:00", "2024-09-02 18:00:00", "2024-09-15 00:00:00"]
    landing.land("external_scores", [(member, scored_on, 0.9) for member in ids] * 2)
    landing.land(
        "attendance",
        [(member, time, None, at("2024-09-27")) for member in ids for time in times],
    )
    job = alerts.AtRiskReturns(landing.store, DEFAULTS)
    landing.run(job, "external_scores", "attendance")
    assert_same_rows(
        collect_rows(job.read()),
        [(member, scored_on, 0.9, at(times[0]), 3) for member in ids],
    )

    def most_from_one_task(table):
        return max(
            pq.read_metadata(path).num_rows for path in table.unfolded().inputFiles()
        )

    assert most_from_one_task(job.signals) <= 200
    assert (
        most_from_one_task(job.returns) <= 100
    )  # a match is made of three signals, and hashing deals unevenly


@pytest.mark.parametrize(
    "name", ["stream_daily_attendance", "stream_cohort_retention", "stream_latest_risk"]
)
def test_many_newcomers_are_sorted_and_written_by_many_tasks(
    spark, awkward_dir, landing, monkeypatch, name
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    build, tables = STREAMS[name]
    job = build(landing.store, Inputs(spark, awkward_dir, DEFAULTS))
    for member_count in (600, 2400):
        ids = [f"M{number}" for number in range(member_count)]
        landing.land(
            "external_scores", [(member, date(2024, 9, 1), 0.9) for member in ids]
        )
        landing.land(
            "attendance",
            [(member, "2024-09-02 06:00:00", None, at("2024-09-03")) for member in ids],
        )
        landing.run(job, *tables)

    seen = job.seen if name == "stream_latest_risk" else job.visitors
    from_each_task = [
        pq.read_metadata(path).num_rows for path in seen.unfolded().inputFiles()
    ]
    assert sum(from_each_task) == 2400
    assert max(from_each_task) <= 250  # hashing deals unevenly


@pytest.mark.parametrize(
    "job",
    [live.incremental_feature_refresh, live.roster_upsert],
    ids=lambda job: job.__name__,
)
def test_merges_resume_without_redoing_finished_batches(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        fail_after_writing(patch, failing_batch=1)
        job(spark, awkward_dir, store=tmp_path)
    finished = get_file_mtimes(tmp_path)
    assert_matches_reference_sql(
        job(spark, awkward_dir, store=tmp_path), awkward_dir, job.__name__
    )
    assert finished.items() < get_file_mtimes(tmp_path).items()


@pytest.mark.parametrize(
    "job",
    [live.incremental_feature_refresh, live.stream_daily_attendance],
    ids=lambda job: job.__name__,
)
def test_a_later_run_takes_exactly_the_rows_that_arrived_since(
    spark, awkward_dir, landing, job
):
    so_far = collect_rows(
        run_query(
            awkward_dir,
            "SELECT * FROM attendance WHERE received_at <= DATE '2024-07-06'",
        )
    )
    july = write_tables(landing.folder / "july", attendance=so_far)
    job(
        spark,
        july,
        store=landing.store.root,
        settings=replace(DEFAULTS, snapshot_cap=date(2024, 7, 6)),
    )

    caught_up = job(spark, awkward_dir, store=landing.store.root).drop("change")
    assert_same_rows(
        collect_rows(caught_up),
        collect_rows(
            run_reference_sql(awkward_dir, job.__name__).select(caught_up.columns)
        ),
    )


def test_a_later_run_finds_new_scores_for_old_dates_and_copies_no_old_one(
    spark, awkward_dir, landing
):
    every = collect_rows(run_query(awkward_dir, "SELECT * FROM external_scores"))
    for folder in (
        write_tables(landing.folder / "first", external_scores=every[::2]),
        awkward_dir,
    ):
        risk = live.stream_latest_risk(spark, folder, store=landing.store.root)
    assert_matches_reference_sql(risk, awkward_dir, "stream_latest_risk")
    copied = spark.read.option("recursiveFileLookup", True).parquet(
        f"{landing.store.root}/landing"
    )
    assert_same_rows(
        collect_rows(copied.select("member_id", "scored_on")),
        [row[:2] for row in every],
    )


def test_feature_state_moves_on_through_compactions_but_not_back(
    spark, awkward_dir, landing
):
    rows = collect_rows(run_query(awkward_dir, "SELECT * FROM attendance"))
    random.Random(3).shuffle(rows)
    for batch, earliest in enumerate(
        [date(2024, 6, 1), date(2024, 7, 6), date(2024, 8, 31), DAY]
    ):
        refresh = merges.FeatureRefresh(landing.store, earliest, DEFAULTS)
        refresh.state.compact_after = 2
        folder = write_tables(landing.folder / str(batch), attendance=rows[batch::4])
        refresh.merge(spark.read.parquet(folder), batch)

    expected = collect_rows(run_reference_sql(awkward_dir, "stream_member_features"))
    assert_same_rows(collect_rows(refresh.publish(DAY).drop("change")), expected)
    with pytest.raises(PySparkException, match="condensed beyond"):
        refresh.publish(date(2024, 7, 6))


def test_resuming_on_a_grown_table_equals_a_fresh_run(spark, tmp_path):
    """The new rows tie with the last arrival, copy a delivered row, bear an older arrival, or fill in a join date."""
    first, last = at("2024-06-20"), at("2024-09-20")
    visit = ("B", "2024-09-19 06:00:00", "Row", last)
    undated = ("C", "Active", "Unlimited", None, None, None, "", "", last)
    scores = [("B", date(2024, 9, 14), 0.9)]
    before = {
        "attendance": [("A", "2024-06-19", "Row", first), visit],
        "memberships": [
            ("A", "Active", "8x/month", "2024-06-01", None, None, "", "", first),
            undated,
        ],
        "external_scores": scores,
    }
    added = {
        "attendance": [
            visit,
            ("C", "2024-08-01", "Row", last),
            ("D", "2024-06-18", "Row", first),
        ],
        "memberships": [("B", *undated[1:]), ("D", *undated[1:-1], at("2024-05-01"))],
        "external_scores": [*scores, ("C", date(2024, 7, 27), 0.8)],
    }
    small = write_tables(tmp_path / "small", **before)
    grown = write_tables(
        tmp_path / "grown", **{table: before[table] + added[table] for table in before}
    )
    # Scoring fixes its roster when it first runs for a date, so for that job only the check-ins grow.
    whole_roster = {"memberships": before["memberships"] + added["memberships"]}
    starts = {
        "stream_churn_scoring": write_tables(
            tmp_path / "rostered", **(before | whole_roster)
        )
    }

    def resumed_and_fresh(name, job):
        job(spark, starts.get(name, small), store=tmp_path / name)
        resumed = job(spark, grown, store=tmp_path / name).drop("change")
        return collect_rows(resumed), collect_rows(job(spark, grown).drop("change"))

    runs = [
        partial(resumed_and_fresh, name, job)
        for name, job in discover_jobs().items()
        if job.__module__ == live.__name__
    ]
    assert len(runs) == 11
    for resumed, fresh in run_concurrently(spark, *runs, at_once=6):
        assert resumed
        assert_same_rows(resumed, fresh)


def test_a_later_snapshot_date_reads_no_delivery_again(spark, awkward_dir, tmp_path):
    run = partial(live.stream_member_features, spark, awkward_dir, store=tmp_path)
    run(settings=replace(DEFAULTS, snapshot_cap=date(2024, 8, 3)))
    deliveries = list((tmp_path / "landing").rglob("*.parquet"))
    for delivery in deliveries:
        delivery.write_text(
            "Damage made up for the test: reading this file would fail."
        )
    assert deliveries
    assert_matches_reference_sql(run(), awkward_dir, "stream_member_features")


def test_a_landing_folder_is_streamed_where_it_lies(spark, awkward_dir, tmp_path):
    rows = collect_rows(run_query(awkward_dir, "SELECT * FROM attendance"))
    for number in range(2):
        write_tables(
            tmp_path / "data" / "landing" / "attendance" / str(number),
            attendance=rows[number::2],
        )
        features = live.stream_member_features(
            spark, tmp_path / "data", store=tmp_path / "store"
        )
    assert_matches_reference_sql(features, awkward_dir, "stream_member_features")
    assert not (tmp_path / "store" / "landing").exists()
