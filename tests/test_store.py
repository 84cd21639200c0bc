"""Test store round trips, reruns and recovery from interrupted writes."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast import Store, read_report, stored_report
from holdfast.plans import ingest, snapshots
from holdfast.runtime import create_small_df
from holdfast.sources import catalog
from holdfast.sources.batches import BatchTable, upsert_by
from holdfast.sources.deliveries import Feed, split_into_deliveries
from holdfast.sources.files import move
from holdfast.sources.raw import STREAM_SCHEMAS
from holdfast.sources.store import Table
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    get_file_mtimes,
    collect_rows,
)

JULY = date(2024, 7, 6)
AUGUST = date(2024, 8, 31)
SEPTEMBER = date(2024, 9, 28)
NOTES = Table("notes", "key string, value bigint")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def notes(spark, **values):
    return create_small_df(spark, values.items(), NOTES.columns)


def mark_incomplete(output_dir):
    """Delete the ``_SUCCESS`` marker to simulate an interrupted write."""
    Path(output_dir, "_SUCCESS").unlink()


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_round_trip_preserves_values(spark, store, file_format):
    table = Table(
        "values", "text string, number double, time timestamp_ntz", file_format
    )
    texts = [
        None,
        "",
        " ",
        "\tpadded ",
        'a,"b"',
        '"',
        "back\\",
        "#1",
        "NA",
        "null",
        "岚",
    ]
    texts += ["two\nlines", "two\r\nlines", "end\r"]
    rows = [(text, 0.1 + 0.2, at("2024-03-10 02:30:00")) for text in texts] + [
        ("x", None, None)
    ]
    assert_same_rows(
        collect_rows(store.put(table, create_small_df(spark, rows, table.columns))),
        rows,
    )


def test_serve_returns_requested_or_latest_complete_partition(spark, store):
    assert store.serve(NOTES) is None
    for day in (SEPTEMBER, AUGUST):
        store.put(NOTES, notes(spark, a=day.month), day)
    assert [store.serve(NOTES, wanted=day).day for day in (None, AUGUST, JULY)] == [
        SEPTEMBER,
        AUGUST,
        SEPTEMBER,
    ]

    mark_incomplete(store.path(NOTES.name, SEPTEMBER))
    assert collect_rows(store.serve(NOTES).rows) == [("a", 8)]
    with pytest.raises(FileNotFoundError):
        store.get(NOTES, SEPTEMBER)


def test_serve_falls_back_to_csv_only_when_parquet_is_missing(spark, store):
    csv_table = Table("notes_csv", NOTES.columns, "csv")
    store.put(csv_table, notes(spark, a=1), SEPTEMBER)
    assert store.serve(NOTES, csv_table).day == SEPTEMBER
    store.put(NOTES, notes(spark, a=2), JULY)
    assert store.serve(NOTES, csv_table).day == JULY


def test_put_dates_overwrites_expected_partitions_and_preserves_others(spark, store):
    schema = f"snapshot_date date, {NOTES.columns}"
    store.put_dates(
        NOTES,
        create_small_df(
            spark, [(day, "old", 1) for day in (JULY, AUGUST, SEPTEMBER)], schema
        ),
    )
    store.put_dates(
        NOTES,
        create_small_df(spark, [(SEPTEMBER, "new", 2)], schema),
        expected=[AUGUST, SEPTEMBER],
    )
    assert store.dates(NOTES) == [JULY, AUGUST, SEPTEMBER]
    assert sorted(collect_rows(store.get_dates(NOTES, store.dates(NOTES)))) == [
        (JULY, "old", 1),
        (SEPTEMBER, "new", 2),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_ordered_table_writes_one_sorted_file_per_partition(spark, store):
    table = Table("lists", "position bigint", "csv", order=("position",))
    rows = [(day, position) for position in range(12, 0, -1) for day in (JULY, AUGUST)]
    store.put_dates(
        table,
        create_small_df(spark, rows, "snapshot_date date, position bigint").repartition(
            5
        ),
    )
    for day in (JULY, AUGUST):
        (file,) = Path(store.path(table.name, day)).glob("*.csv")
        assert file.read_text().split() == ["position", *map(str, range(1, 13))]


@pytest.mark.usefixtures("like_a_cluster")
def test_attendance_ingest_writes_sorted_output_and_is_idempotent(
    spark, store, awkward_dir
):
    for _ in range(2):
        stored_df = ingest.attendance_ingest(spark, awkward_dir, store=store.root)
    files = sorted(Path(store.path(catalog.CHECKINS.name)).glob("*.parquet"))
    sort_keys = [row[:2] for file in files for row in collect_rows(pq.read_table(file))]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert_matches_reference_sql(stored_df, awkward_dir, "attendance_ingest")


def test_restarted_backfill_builds_only_missing_partitions(spark, store, tiny_dir):
    snapshots.weekly_snapshot_backfill(
        spark, tiny_dir, first="2024-06-29", last="2024-07-20", store=store.root
    )
    partition_dirs = [
        store.path(catalog.WEEKLY_SNAPSHOTS.name, day)
        for day in store.dates(catalog.WEEKLY_SNAPSHOTS)
    ]
    mark_incomplete(partition_dirs.pop())
    mtimes_before = [get_file_mtimes(path) for path in partition_dirs]

    backfill_df = snapshots.weekly_snapshot_backfill(spark, tiny_dir, store=store.root)
    assert_matches_reference_sql(backfill_df, tiny_dir, "weekly_snapshot_backfill")
    assert (
        len(mtimes_before) == 3
        and [get_file_mtimes(path) for path in partition_dirs] == mtimes_before
    )


def test_report_requires_only_feature_snapshot(spark, store, tiny_dir):
    with pytest.raises(FileNotFoundError, match="Run feature_snapshot first"):
        read_report(store)
    num_members = snapshots.feature_snapshot(spark, tiny_dir, store=store.root).count()
    report = read_report(store)
    metrics = collect_rows(report.figures)
    assert [value for section, _, value, _ in metrics if section == "kpi"] == [None] * 3
    assert (
        sum(value for section, _, value, _ in metrics if section == "plan")
        == num_members
    )
    assert (
        report.outreach.rows.isEmpty()
        and report.churn_factors.rows.isEmpty()
        and not report.cohorts.rows.isEmpty()
    )
    report_df = stored_report(spark, store.root).filter(
        "label NOT IN ('pr_auc', 'precision_at_top_share')"
    )
    section_dates = set(collect_rows(report_df.select("section", "source_date")))
    assert section_dates == {
        (section, SEPTEMBER) for section in ("kpi", "tenure", "plan", "cohort")
    }


def test_report_falls_back_to_non_empty_partitions_without_modifying_store(
    spark, store, tiny_dir, tmp_path
):
    churn_rate = (
        snapshots.training_set(spark, tiny_dir, as_of=JULY, store=store.root)
        .groupBy()
        .avg("churned")
        .first()[0]
    )
    outreach_row = (
        1,
        " 007",
        'Ann "A", Ames',
        "Limited",
        "New (0-3mo)",
        21,
        0,
        "0.50",
        "Medium",
    )
    for day, rows in {JULY: [], AUGUST: [outreach_row], SEPTEMBER: []}.items():
        store.put(
            catalog.OUTREACH_FROM_SCORES,
            create_small_df(spark, rows, catalog.OUTREACH_COLUMNS),
            day,
        )
    for day in (JULY, AUGUST):
        importances = [(f"input {rank}", 1 / rank, 0.0, rank) for rank in range(1, 8)]
        store.put(
            catalog.ARCHIVED_IMPORTANCE,
            create_small_df(spark, importances, catalog.IMPORTANCE_COLUMNS),
            day,
        )
    store.put_record(catalog.RUN_FILES, ("model_metadata_1.json", '{"pr_auc": 0.25}'))
    mtimes_before = get_file_mtimes(store.root)

    report_df = stored_report(spark, store.root, export=str(tmp_path / "list"))
    assert_same_rows(
        collect_rows(report_df.filter("section IN ('kpi', 'outreach', 'driver')")),
        [
            ("kpi", "positive_rate", churn_rate, None, JULY),
            ("kpi", "pr_auc", 0.25, None, None),
            ("kpi", "precision_at_top_share", None, None, None),
            ("outreach", " 007", 0.5, 1, AUGUST),
            *(
                ("driver", f"input {rank}", 1 / rank, rank, JULY)
                for rank in range(1, 6)
            ),
        ],
    )
    assert collect_rows(
        catalog.OUTREACH.reader(spark).load(str(tmp_path / "list"))
    ) == [outreach_row]
    assert get_file_mtimes(store.root) == mtimes_before


def test_failed_overwrite_preserves_previous_result(spark, store):
    store.put(NOTES, notes(spark, a=1), JULY)
    failing_df = spark.range(2).selectExpr(
        "'a' AS key", "1 div id AS value", f"DATE '{JULY}' AS snapshot_date"
    )
    for write in (
        lambda: store.put(NOTES, failing_df, JULY),
        lambda: store.put_dates(NOTES, failing_df),
    ):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write()
        assert store.dates(NOTES) == [JULY] and collect_rows(
            store.get(NOTES, JULY)
        ) == [("a", 1)]
    store.put(NOTES, notes(spark, a=3), JULY)
    assert collect_rows(spark.read.parquet(f"{store.root}/{NOTES.name}")) == [
        ("a", 3, JULY)
    ]


def stop(*_):
    raise RuntimeError("stopped on purpose")


@pytest.mark.parametrize(("renames", "served"), [(0, 1), (1, 1), (2, 2)])
def test_overwrite_is_atomic_when_interrupted_between_renames(
    spark, store, monkeypatch, renames, served
):
    for day in (JULY, AUGUST):
        store.put(NOTES, notes(spark, a=1), day)
    allowed_moves = iter([move] * renames)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(
            "holdfast.sources.files.move",
            lambda *args: next(allowed_moves, stop)(*args),
        )
        store.put(NOTES, notes(spark, a=2), AUGUST)
    assert store.serve(NOTES).day == AUGUST and collect_rows(
        store.get(NOTES, AUGUST)
    ) == [("a", served)]
    assert sorted(collect_rows(store.get_dates(NOTES, store.dates(NOTES)))) == [
        (JULY, "a", 1),
        (AUGUST, "a", served),
    ]

    store.put(NOTES, notes(spark, a=3), AUGUST)
    assert sorted(collect_rows(spark.read.parquet(f"{store.root}/{NOTES.name}"))) == [
        ("a", 1, JULY),
        ("a", 3, AUGUST),
    ]


def test_failed_batch_retry_preserves_committed_rows(spark, store):
    table = BatchTable(store, NOTES)
    table.write(notes(spark, a=1), 0)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.write(spark.range(2).selectExpr("'a' AS key", "1 div id AS value"), 0)
    assert collect_rows(table.read()) == [("a", 1, 0)]


def test_retrying_interrupted_split_with_fewer_deliveries_writes_each_row_once(
    spark, store, monkeypatch
):
    rows = [("A", "2024-09-01", "Row", at(f"2024-09-0{day}")) for day in range(1, 9)]
    feed = Feed(
        "attendance", create_small_df(spark, rows, STREAM_SCHEMAS["attendance"])
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr("holdfast.sources.files.write_text", stop)
        split_into_deliveries(feed, store.root, 4)
    assert_same_rows(
        collect_rows(
            feed.table.reader(spark).load(split_into_deliveries(feed, store.root, 2))
        ),
        rows,
    )


def test_jobs_accept_stored_clean_tables_as_input(spark, store, awkward_dir):
    for job in (ingest.attendance_ingest, ingest.roster_ingest):
        job(spark, awkward_dir, store=store.root)
    assert_matches_reference_sql(
        snapshots.training_set(spark, store.root), awkward_dir, "training_set"
    )


def test_stored_snapshots_returns_requested_or_latest_date(spark, store, tiny_dir):
    dates = (AUGUST, JULY)
    row_counts = {
        day: snapshots.feature_snapshot(
            spark, tiny_dir, as_of=day, store=store.root
        ).count()
        for day in dates
    }
    snapshots_df = snapshots.stored_snapshots(
        spark, store.root, requests=("latest", str(JULY), "2024-01-01")
    )
    assert sorted(
        collect_rows(snapshots_df.groupBy("request", "snapshot_date").count())
    ) == [
        ("2024-01-01", AUGUST, row_counts[AUGUST]),
        (str(JULY), JULY, row_counts[JULY]),
        ("latest", AUGUST, row_counts[AUGUST]),
    ]


def test_batch_table_upserts_by_key_across_compactions(spark, store):
    table = BatchTable(store, NOTES, upsert_by("key"), compact_after=2)
    assert table.read().isEmpty() and table.last_batch() == -1
    for batch_id, values in enumerate(
        [{"a": 1, "b": 1}, {"b": 2}, {}, {"c": 4}, {"a": 5}]
    ):
        table.write(notes(spark, **values), batch_id)
    assert sorted(collect_rows(table.read())) == [("a", 5, 4), ("b", 2, 1), ("c", 4, 3)]
    assert sorted(collect_rows(table.read(through=1))) == [("a", 1, 0), ("b", 2, 1)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, store):
    table = BatchTable(store, NOTES)
    table.write(notes(spark, a=1), 0)
    mark_incomplete(
        Path(
            table.write(notes(spark, b=2), 1).inputFiles()[0].removeprefix("file:")
        ).parent
    )
    assert collect_rows(table.read()) == [("a", 1, 0)]
    for _ in range(2):
        table.write(notes(spark, b=2), 1)
    assert sorted(collect_rows(table.read())) == [("a", 1, 0), ("b", 2, 1)]
    with pytest.raises(ValueError, match="already holds"):
        table.write(notes(spark, a=9), 0)


def test_append_only_table_is_compacted(spark, store):
    table = BatchTable(store, NOTES, compact_after=2)
    for batch_id in range(6):
        table.write(notes(spark, a=1), batch_id)
    assert sorted(collect_rows(table.read())) == [
        ("a", 1, batch_id) for batch_id in range(6)
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
