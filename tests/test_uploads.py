"""Test CSV upload parsing against Python's csv module. All files, including malformed ones, are synthetic."""

import csv
import io

import pytest

from holdfast import Settings, Store
from holdfast.operators import uploads
from holdfast.plans import archive, studios
from holdfast.sources import catalog
from holdfast.sources.headers import ATTENDANCE, MEMBERS
from tests.support import assert_same_rows, at, collect_rows, write_tables


def read_with_python(folder_id, content, layout):
    reader = csv.reader(io.StringIO(content.removeprefix("\N{BOM}"), newline=""))
    headers, *rows = [row for row in reader if row] or [[]]
    column_indices = layout.places_in(headers)
    if not set(layout.required) <= set(column_indices):
        return []
    return [
        (
            folder_id,
            row_number,
            *(
                dict(enumerate(row)).get(column_indices.get(field))
                for field in layout.fields
            ),
        )
        for row_number, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    "layout", [ATTENDANCE, MEMBERS], ids=lambda layout: layout.file_name
)
@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_parsed_records_match_csv_module(spark, request, tables, layout):
    files_df = spark.read.parquet(
        f"{request.getfixturevalue(tables)}/export_files.parquet"
    )
    expected = [
        record
        for folder_id, file_name, content in collect_rows(files_df)
        if file_name == layout.file_name
        for record in read_with_python(folder_id, content, layout)
    ]
    assert len(expected) > 100
    assert_same_rows(collect_rows(uploads.parse_records(files_df, layout)), expected)


def test_header_mapping_uses_each_column_once_and_prefers_leftmost():
    headers = ["End Date", "plan_end_date", "ID", " member_id", "Plan-End/Date", "id"]
    assert MEMBERS.places_in(headers) == {
        "member_id": 2,
        "plan_cancel_date": 1,
        "plan_end_date": 4,
    }


def test_large_fields_and_malformed_quotes_do_not_affect_other_files(spark, tmp_path):
    large_field = 'line, with "quotes"\n' * 50_000
    files = [
        (
            1,
            "Attendance.csv",
            'member,datetime,class_type\nA,2024-01-01,"'
            + large_field.replace('"', '""')
            + '"\n',
        ),
        (2, "Attendance.csv", 'member,datetime\n"B,2024-01-01\n' + "C,soon\n" * 50_000),
        (
            3,
            "Attendance.csv",
            'member,datetime,class_type\nD,2024-01-01,24" box\nE,2024-01-01,30" box',
        ),
    ]
    loaded_df = studios.export_attendance_load(
        spark, write_tables(tmp_path, export_files=files)
    )
    class_ts = at("2024-01-01")
    assert sorted(collect_rows(loaded_df)) == [
        (1, "A", class_ts, large_field),
        (2, '"B', class_ts, "CrossFit"),
        (3, "D", class_ts, '24" box'),
        (3, "E", class_ts, '30" box'),
    ]


def test_reports_rejected_files_and_folders_from_upload_directory(spark, tmp_path):
    files = {
        "1/Attendance.csv": "member,datetime\nA,2024-01-01\n",
        "2/Attendance.csv": "Who,When\nA,2024-01-01\n",
        "3/Attendance.csv": "member,datetime\nA,2024-01-01\n",
        "3/Members.csv": "plan\nVIP\n",
        "4/notes.txt": "nothing yet",
    }
    for name, content in files.items():
        (path := tmp_path / "uploads" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    store = Store(spark, tmp_path / "store")
    for job in (studios.export_attendance_load, studios.export_roster_load):
        job(spark, tmp_path, store=store.root)
    training_df = studios.export_training_sets(spark, tmp_path, store=store.root)

    actual_df = training_df.select("folder_id", "snapshot_as_of", "label_mode")
    assert collect_rows(actual_df) == [(1, at("2024-01-01"), "no-membership-data")]
    rejected_attendance_df = store.get(catalog.REJECTED_ATTENDANCE_FILES)
    assert collect_rows(rejected_attendance_df) == [
        (2, "Attendance.csv", "class_ts,member_id", ["Who", "When"])
    ]
    assert collect_rows(store.get(catalog.REJECTED_ROSTER_FILES)) == [
        (3, "Members.csv", "member_id", ["plan"])
    ]
    assert sorted(collect_rows(store.get(catalog.REJECTED_FOLDERS))) == [
        (2, "attendance_columns_missing", "class_ts,member_id", ["Who", "When"], None),
        (3, "roster_id_missing", "member_id", ["member", "datetime"], ["plan"]),
        (4, "no_attendance_file", "", None, None),
    ]


def test_reads_run_metadata_from_json_files(spark, tmp_path):
    (models_dir := tmp_path / "models").mkdir()
    (models_dir / "model_metadata_2024-01-06.json").write_text(
        '{\n  "pr_auc": 0.25,\n  "pr_auc": 0.5\n}'
    )
    (models_dir / "model_metadata_2024-01-13.json").write_text("")
    history_df = archive.run_metadata_read(spark, tmp_path).select(
        "is_latest", "parsed", "pr_auc"
    )
    assert sorted(collect_rows(history_df)) == [(False, True, 0.5), (True, False, None)]


def test_folder_validation_ignores_unexpected_files_and_subfolders(
    spark, tmp_path, caplog
):
    csv_text = "member,datetime\nA,2024-01-01\n"
    root = tmp_path / "a+b 100%" / "uploads"
    files = {
        "1/Attendance.csv": csv_text,
        "2/Attendance.csv": "",
        "2/old/notes.txt": "x",
        "3/1/Attendance.csv": csv_text,
    }
    for name, content in (
        files
        | {
            "backup/Attendance.csv": csv_text,
            "01/Attendance.csv": "",
            "readme.txt": "x",
        }
    ).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)
    verdicts_df = studios.export_folder_check(spark, root.parent).select(
        "folder_id", "verdict"
    )
    assert sorted(collect_rows(verdicts_df)) == [
        (1, "ok"),
        (2, "attendance_columns_missing"),
        (3, "no_attendance_file"),
    ]
    assert "backup/Attendance.csv" in caplog.text


def test_null_tokens_apply_to_uploads(spark, tmp_path):
    content = "member,datetime,class_type\nNA,2024-01-01,Row\nA,2024-01-01,NA\n"
    data_dir = write_tables(tmp_path, export_files=[(1, "Attendance.csv", content)])
    loaded_df = studios.export_attendance_load(
        spark, data_dir, settings=Settings(csv_null_tokens=("NA",))
    )
    assert collect_rows(loaded_df) == [(1, "A", at("2024-01-01"), "CrossFit")]


def test_unquoted_nan_and_infinity_parse_as_null(spark, tmp_path):
    cases = {
        '{"pr_auc": NaN, "model_type": "a \\" NaN", "features": [1, {"x": Infinity}]}': (
            True,
            'a " NaN',
            None,
            2,
        ),
        '{"x": -Infinity, "pr_auc": -0.5}': (True, None, -0.5, None),
        **dict.fromkeys(
            ['{"x": nan}', '{"x": -NaN}', '{"x": +Infinity}', '{"x": NaNs}'],
            (False, None, None, None),
        ),
    }
    data_dir = write_tables(
        tmp_path,
        run_metadata=[
            (f"model_metadata_{i}.json", body) for i, body in enumerate(cases)
        ],
    )
    history_df = archive.run_metadata_read(spark, data_dir).orderBy("file_name")
    assert collect_rows(
        history_df.select("parsed", "model_type", "pr_auc", "feature_count")
    ) == list(cases.values())
