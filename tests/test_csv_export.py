"""End-to-end tests for a single gym's CSV export, using synthetic members and hand-computed expected values."""

import logging
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast import Store, cohort_retention, feature_snapshot, training_set
from holdfast.operators import features, labels, outreach
from holdfast.plans.ingest import attendance_ingest, roster_ingest
from holdfast.plans.inputs import Inputs
from holdfast.settings import DEFAULTS
from holdfast.sources import catalog
from tests.support import at, collect_by_member, collect_rows, write_tables

ATTENDANCE = """Member ID,Check-In Time,Class Type
A,2024-09-28 00:00:00,Endurance
A,2024-09-28 06:00:00,CrossFit
A,2024-08-31 00:00:00,CrossFit
A,2024-08-30 12:00:00,
A,2024-08-30 00:00:00,CrossFit
A,2024-07-06 00:00:00,CrossFit
A,2024-07-05 23:59:59,Endurance
B,2024-06-30 00:00:00,CrossFit
B,2024-09-06 18:00:00,CrossFit
B,2024-09-06 18:00:00,CrossFit
C,2023-09-29 00:00:00,CrossFit
C,2024-08-14 00:00:00,CrossFit
D,2024-04-01 00:00:00,CrossFit
E,2024-09-27 18:00:00,CrossFit
F,not a date,CrossFit
F,2030-01-01 07:30:00,CrossFit
H,2024-09-10 09:00:00,CrossFit
"""
MEMBERS = """id,status,plan_name,member_since,cancel_date,end_date,first,last
A,Cancelled,Unlimited Monthly,2024-07-01,,2024-09-28,Ann,Ames
B,Active,12x/month,2024-06-15,,,Bo,Bell
B,Cancelled,Drop In,2024-06-15,2024-07-01,2024-07-31,Bo,Bell
C,Active,VIP,,2024-09-28,,,
D,Active,Coach,2024-04-01,,,Di,Dunn
G,Cancelled,Drop In,2024-07-20,,,Gus,Gray
H,Active,Unlimited,2024-09-01,2024-10-15,2024-09-20,Hal,Hart
"""
DAY = date(2024, 9, 28)


@pytest.fixture
def export(tmp_path):
    def write_export(attendance=ATTENDANCE, members=MEMBERS):
        (tmp_path / "Attendance.csv").write_bytes(attendance.encode())
        if members is not None:
            (tmp_path / "Members.csv").write_bytes(members.encode())
        return str(tmp_path)

    return write_export


def test_feature_snapshot_values(spark, export):
    snapshot_df = feature_snapshot(spark, export())
    assert collect_by_member(snapshot_df, *features.MODEL_INPUTS) == {
        "A": (0, 2, 2, 6, 84, "New (0-3mo)", "Unlimited"),
        "B": (21, 2, 0, 3, 90, "Early (3-6mo)", "Limited"),
        "C": (45, 0, 1, 2, 365, "Long-Term (12+mo)", "Unlimited"),
        "D": (180, 0, 0, 1, 180, "Established (6-12mo)", "Coach/Staff"),
        "E": (0, 1, 0, 1, 0, "New (0-3mo)", "Other"),
        "H": (17, 1, 0, 1, 17, "New (0-3mo)", "Unlimited"),
    }
    details = collect_by_member(
        snapshot_df,
        "class_type_share_endurance",
        "status",
        "member_since",
        "first_name",
    )
    assert details["A"] == (pytest.approx(1 / 3), "cancelled", at("2024-07-01"), "Ann")
    assert details["C"] == (0, "active", at("2023-09-29"), "")
    assert details["E"] == (0, None, None, "")


def test_cohorts_include_staff_and_members_without_checkins(spark, export):
    assert collect_rows(cohort_retention(spark, export())) == [
        ("2023-09", "2023-09", 1, 1, 1.0, 0),
        ("2023-09", "2024-08", 1, 1, 1.0, 11),
        ("2024-04", "2024-04", 1, 1, 1.0, 0),
        ("2024-06", "2024-06", 1, 1, 1.0, 0),
        ("2024-06", "2024-09", 1, 1, 1.0, 3),
        ("2024-07", "2024-07", 1, 2, 0.5, 0),
        ("2024-07", "2024-08", 1, 2, 0.5, 1),
        ("2024-07", "2024-09", 1, 2, 0.5, 2),
        ("2024-09", "2024-09", 1, 1, 1.0, 0),
    ]


def test_labels_are_derived_from_dates_not_status(spark, export, tmp_path, caplog):
    caplog.set_level(logging.INFO, "holdfast")
    store = Store(spark, tmp_path / "store")
    training_df = training_set(spark, export(), store=store.root)
    assert collect_by_member(
        training_df, "churned", "churn_event_type", "churn_event_date"
    ) == {
        "A": (0, "none", None),
        "B": (0, "none", None),
        "C": (1, "membership", at("2024-09-28")),
        "E": (0, "none", None),
        "H": (1, "membership", at("2024-10-15")),
    }
    assert "mode membership-status, positive rate 0.400" in caplog.text
    for table in (
        catalog.FEATURES,
        catalog.FEATURES_CSV,
        catalog.COHORTS,
        catalog.TRAINING,
    ):
        assert store.dates(table) == [DAY]


def test_missing_roster_yields_no_churn_or_cohorts(spark, export, tmp_path, caplog):
    caplog.set_level(logging.INFO, "holdfast")
    store = Store(spark, tmp_path / "store")
    training_df = training_set(spark, export(members=None), store=store.root)
    assert collect_by_member(training_df, "churned", "plan_norm") == dict.fromkeys(
        "ABCDEH", (0, "Other")
    )
    assert training_df.columns == catalog.TRAINING.schema.names
    assert "mode no-membership-data" in caplog.text
    assert collect_rows(store.get(catalog.LABEL_REPORT, DAY)) == [
        ("no-membership-data", 6, 0.0)
    ]
    assert store.get(catalog.COHORTS, DAY).count() == 0


def test_contact_list_includes_limited_plans_and_falls_back_to_member_id(spark, export):
    training_df = (
        Inputs(spark, export(), DEFAULTS).training(DAY).withColumn("score", F.lit(0.6))
    )
    contacts_df = outreach.build_contact_lists(
        outreach.eligible(training_df, DEFAULTS.outreach), ["snapshot_as_of"], 15
    )
    assert collect_by_member(contacts_df, "position", "member_name") == {
        "B": (1, "Bo Bell"),
        "C": (2, "C"),
    }


def test_requested_date_can_only_move_snapshot_earlier(spark, export):
    inputs = Inputs(spark, export(), DEFAULTS)
    assert [
        inputs.snapshot_date(as_of) for as_of in (None, "2024-12-31", "2024-05-01")
    ] == [DAY, DAY, date(2024, 5, 1)]
    stale_inputs = Inputs(
        spark, export("member,datetime\nA,2024-02-03 18:00:00\n"), DEFAULTS
    )
    assert stale_inputs.snapshot_date("2024-05-01") == date(2024, 2, 3)


def test_empty_rerun_overwrites_only_its_date_partition(spark, export, tmp_path):
    store = Store(spark, tmp_path / "store")
    for as_of in (DAY, "2024-05-01"):
        feature_snapshot(spark, export(), as_of=as_of, store=store.root)
    rerun_df = feature_snapshot(
        spark, export("member,datetime\nZ,2024-09-28 06:00:00\n"), store=store.root
    )
    assert rerun_df.columns == catalog.FEATURES.schema.names
    for table in (catalog.FEATURES, catalog.FEATURES_CSV):
        assert [store.get(table, day).count() for day in store.dates(table)] == [2, 0]


def test_missing_cancel_date_column_falls_back_to_end_date(spark, export):
    training_df = Inputs(
        spark, export(members="member_id,plan_end_date\nA,2024-09-28\n"), DEFAULTS
    ).training(DAY)
    assert collect_by_member(
        training_df, "churned", "plan_cancel_date", "plan_end_date"
    )["A"] == (1, at("2024-09-28"), None)


def test_roster_csv_quoting_and_tie_breaking(spark, export):
    members = (
        '\N{BOM}"memberId",Plan,First\r\n007,first row,\r\n\r\n'
        '7,VIP,"Cy ""Ace"",\nJr."\r\n007,a later row\r\nNA,,,surplus'
    )
    roster_df = roster_ingest(spark, export(members=members))
    assert collect_by_member(roster_df, "plan", "first_name") == {
        "007": ("a later row", ""),
        "7": ("VIP", 'Cy "Ace",\nJr.'),
        "NA": ("", ""),
    }


def test_accepts_duplicate_and_empty_headers(spark, export):
    checkins_df = attendance_ingest(
        spark, export("Member,,member,a.b,DateTime\nA,,B,,2024-01-01\n")
    )
    assert collect_rows(checkins_df) == [("A", at("2024-01-01"), "CrossFit")]


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (parts_dir := tmp_path / "Attendance.csv").mkdir()
    (parts_dir / "january.csv").write_text("member,datetime\nA,2024-01-01\n")
    (parts_dir / "february.csv").write_text("datetime,member\n2024-02-01,A\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        attendance_ingest(spark, tmp_path)


def test_null_tokens_are_opt_in(spark, export):
    data_dir = export(
        "member,datetime,class_type\nNA,2024-01-01,Row\nA,2024-01-01,NA\n"
    )
    checkins_df = attendance_ingest(
        spark, data_dir, settings=replace(DEFAULTS, csv_null_tokens=("NA",))
    )
    assert collect_rows(checkins_df) == [("A", at("2024-01-01"), "CrossFit")]


def test_large_export_is_split_across_partitions(spark, export):
    records = "".join(f'm{i},2024-01-01,"Row, ""fast"""\n' for i in range(300_000))
    checkins_df = Inputs(
        spark, export("member,datetime,class_type\n" + records), DEFAULTS
    ).checkins
    partition_counts = (
        checkins_df.groupBy(F.spark_partition_id(), "class_type").count().collect()
    )
    assert len(partition_counts) > 1
    assert {row.class_type for row in partition_counts} == {'Row, "fast"'}
    assert sum(row["count"] for row in partition_counts) == 300_000


@pytest.mark.parametrize(
    ("attendance", "members", "message"),
    [
        ("member,when\nA,2024-01-01\n", MEMBERS, "no column for class_ts"),
        ("", MEMBERS, "no column for member_id, class_ts"),
        (ATTENDANCE, "name,plan\n", "no column for member_id"),
        ("member,datetime\nA,soon\n", MEMBERS, "no clean check-in"),
    ],
)
def test_invalid_exports_raise_descriptive_errors(
    spark, export, attendance, members, message
):
    with pytest.raises(ValueError, match=message):
        feature_snapshot(spark, export(attendance, members))


def test_missing_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        feature_snapshot(spark, tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError, match="Attendance.csv"):
        feature_snapshot(spark, tmp_path)
    spark.sql("SELECT 'A' AS member_id").write.parquet(
        str(tmp_path / "attendance.parquet")
    )
    with pytest.raises(ValueError, match="no column class_ts"):
        attendance_ingest(spark, tmp_path)


def test_missing_roster_table_columns_are_treated_as_null(spark, tmp_path):
    write_tables(tmp_path, attendance=[("7", "2024-01-05", None, at("2024-01-05"))])
    memberships_df = spark.sql(
        "SELECT 7 AS member_id, DATE '2024-03-01' AS plan_end_date"
    )
    memberships_df.write.parquet(f"{tmp_path}/memberships.parquet")
    expected = ("7", "", "", "", "", "Other", None, at("2024-03-01"), at("2024-01-05"))
    assert collect_rows(roster_ingest(spark, tmp_path)) == [expected]


def test_validation_rejects_invalid_snapshot_or_training_set(spark, export):
    training_df = training_set(spark, export())
    with pytest.raises(ValueError, match="no column tenure_days"):
        features.validate_snapshot(training_df.drop("tenure_days"))
    with pytest.raises(ValueError, match="negative recency"):
        features.validate_snapshot(
            training_df.withColumn("days_since_last_checkin", F.lit(-1))
        )
    with pytest.raises(ValueError, match="neither 0 nor 1"):
        labels.validate_labels(training_df.withColumn("churned", F.col("churned") * 2))
    with pytest.raises(ValueError, match="10 rows for 5 members"):
        labels.validate_labels(training_df.union(training_df))
