"""Test settings, the shared checkpoint directory and the CLI."""

from datetime import date
from types import SimpleNamespace

import pytest

from holdfast import Settings, Store, cli
from holdfast.runtime import materialize, get_shared_dir
from tests.support import (
    assert_matches_reference_sql,
    at,
    get_file_mtimes,
    collect_rows,
)


def create_mock_session(master, checkpoint_dir=None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf={"spark.checkpoint.dir": checkpoint_dir},
        chosen=recorded_dirs,
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_mock_session("yarn"))
    session = create_mock_session("yarn", "hdfs:///shared")
    assert get_shared_dir(session) == "hdfs:///shared" and session.chosen == [
        "hdfs:///shared"
    ]


def test_temporary_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    materialized_df = materialize(spark.range(3))
    assert (
        get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
        and materialized_df.count() == 3
    )
    assert Store(spark).root.startswith(checkpoint_dir)


def test_settings_derive_dates_from_run_date():
    defaults = Settings()
    assert (defaults.weekly_dates()[0], defaults.settled_date) == (
        date(2024, 7, 6),
        date(2024, 8, 31),
    )
    assert (defaults.panel_dates()[0], defaults.last_full_month) == (
        date(2023, 9, 30),
        date(2024, 8, 31),
    )
    assert Settings.on(date(2025, 3, 1)).settled_date == date(2025, 1, 25)


def test_cli_runs_job(spark, tiny_dir, tmp_path):
    date_args = ["--today", "2024-10-01", "--as-of", "2024-09-28"]
    path_args = [
        "--data",
        tiny_dir,
        "--store",
        f"{tmp_path}/store",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["training_set", *date_args, *path_args])
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/out"), tiny_dir, "training_set"
    )
    assert (tmp_path / "store" / "features" / "snapshot_date=2024-09-28").is_dir()
    with pytest.raises(SystemExit, match="does not exist"):
        cli.main(["feature_snapshot", "--data", f"{tmp_path}/nowhere"])


def test_cli_sets_time_formats_and_null_tokens_and_reads_from_store(spark, tmp_path):
    (tmp_path / "Attendance.csv").write_text(
        "member,datetime\nA,2024-03-05 06:21\nNA,2024-03-05\nB,2024-03-07 08:00\n"
    )
    store_args = ["--store", f"{tmp_path}/store"]
    format_args = ["--time-format", "yyyy-MM-dd HH:mm", "--csv-null-token", "NA"]
    cli.main(["feature_snapshot", "--data", str(tmp_path), *store_args, *format_args])
    cli.main(["stored_snapshots", *store_args, "--output", f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_rows(output_df.select("member_id", "last_checkin")) == [
        ("A", at("2024-03-05 06:21"))
    ]


def test_cli_sets_list_size_and_top_share(spark, tiny_dir, tmp_path):
    for job, option in {
        "outreach_from_scores": "--list-size=2",
        "top_share_metrics": "--top-share=1",
    }.items():
        cli.main([job, "--data", tiny_dir, option, "--output", f"{tmp_path}/{job}"])
    assert (
        max(
            row.position
            for row in spark.read.parquet(f"{tmp_path}/outreach_from_scores").collect()
        )
        == 2
    )
    assert all(
        row.top_k == row.members
        for row in spark.read.parquet(f"{tmp_path}/top_share_metrics").collect()
    )


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text for name in cli.discover_jobs() | cli.discover_jobs("store")
    )
