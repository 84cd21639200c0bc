"""Test the side outputs that jobs write in addition to the DataFrame they return."""

from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from holdfast import Store
from holdfast.plans import ingest, live, members
from holdfast.settings import DEFAULTS
from holdfast.streaming.counts import DailyAttendance
from tests.support import (
    assert_same_rows,
    at,
    run_query,
    collect_rows,
    run_reference_sql,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def test_class_counts_pivot_has_zero_filled_column_per_class(spark, awkward_dir, store):
    counts = {
        row[:2]: row[2]
        for row in collect_rows(
            members.class_type_counts(spark, awkward_dir, store=store.root)
        )
    }
    names = sorted({name for _, name in counts})
    pivoted = pq.read_table(
        store.path("class_counts", date(2024, 9, 28)), partitioning=None
    )
    assert pivoted.column_names == [
        "member_id",
        *(f"class_count_{name}" for name in names),
    ]
    expected = {
        (member_id, *(counts.get((member_id, name), 0) for name in names))
        for member_id, _ in counts
    }
    assert_same_rows(collect_rows(pivoted), expected)


def test_class_counts_handle_pivot_limit_and_column_name_collisions(
    spark, store, tmp_path
):
    names = ["flow", "\N{LATIN SMALL LIGATURE FL}ow", "flow", "Flow_2", "a.b", "row"]
    data_dir = write_tables(
        tmp_path / "data",
        attendance=[("A", "2024-01-01", name, at("2024-01-01")) for name in names],
    )
    spark.conf.set("spark.sql.pivotMaxValues", "3")
    try:
        counts_df = members.class_type_counts(spark, data_dir, store=store.root)
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")
    assert {row.class_name for row in counts_df.collect()} == {
        "Flow",
        "FLow",
        "Flow_2",
        "A.B",
        "Row",
    }
    (pivoted_row,) = pq.read_table(
        store.path("class_counts", date(2024, 1, 1)), partitioning=None
    ).to_pylist()
    expected = {"A.B": 1, "FLow": 1, "Flow_3": 2, "Flow_2": 1, "Row": 1}
    assert pivoted_row == {
        "member_id": "A",
        **{f"class_count_{name}": count for name, count in expected.items()},
    }


def test_rejected_rows_are_stored_unchanged_with_rejection_reason(
    spark, awkward_dir, store
):
    report = {
        row[:2]: row[2]
        for row in collect_rows(
            ingest.ingest_quality_report(spark, awkward_dir, store=store.root)
        )
    }
    for source, table_name in {
        "attendance": "rejected_checkins",
        "memberships": "rejected_memberships",
    }.items():
        rejected = collect_rows(pq.read_table(store.path(table_name)))
        assert Counter(row[:-1] for row in rejected) < Counter(
            collect_rows(run_query(awkward_dir, f"SELECT * FROM {source}"))
        )
        for reason in ("no_member_id", "unreadable_time"):
            assert sum(row[-1] == reason for row in rejected) == report.get(
                (source, reason), 0
            )


def test_late_checkins_are_written_to_side_output(spark, awkward_dir, store):
    live.stream_daily_attendance(spark, awkward_dir, store=store.root)
    checkins = collect_rows(
        run_reference_sql(awkward_dir, "checkins").select(
            ["member_id", "class_ts", "class_type", "received_at"]
        )
    )
    late_checkins = [row for row in checkins if row[3] - row[1] > timedelta(hours=168)]
    assert_same_rows(
        collect_rows(DailyAttendance(store, DEFAULTS).late.read().drop("batch")),
        late_checkins,
    )
