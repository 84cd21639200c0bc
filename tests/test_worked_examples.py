"""Small test cases with hand-computed expected values, using synthetic members and a 2024-09-28 snapshot date."""

from datetime import date
from decimal import Decimal

import pytest

from holdfast import OutreachPolicy, Settings
from holdfast.plans import auditing, contacts, ingest, members, retention, snapshots
from tests.support import assert_same_rows, at, collect_rows, write_tables

RECEIVED_AT = at("2024-09-29")


def visits(member, *timestamps):
    return [(member, ts, None, RECEIVED_AT) for ts in timestamps]


def membership(
    member, plan="Unlimited", since="2024-01-01", cancel=None, end=None, status="Active"
):
    return member, status, plan, since, cancel, end, "", "", RECEIVED_AT


@pytest.fixture
def folder(tmp_path):
    def write_inputs(attendance=(), **tables):
        """Write the input tables, adding a post-snapshot check-in so the default snapshot date applies."""
        return write_tables(
            tmp_path, attendance=[*attendance, *visits("later", "2024-09-29")], **tables
        )

    return write_inputs


@pytest.mark.parametrize("undated_plan", ["8x/month", "Coach"])
def test_late_arriving_first_checkin_does_not_change_panel_roster(
    spark, folder, undated_plan
):
    data_dir = folder(
        [
            ("A", "2024-08-01", None, at("2024-09-10")),
            ("A", "2024-08-20", None, at("2024-08-20")),
        ],
        memberships=[
            membership("A", since="2024-08-10"),
            membership("A", undated_plan, since=None),
        ],
    )
    assert ingest.roster_ingest(spark, data_dir).first().plan_norm == "Unlimited"
    panel_df = snapshots.point_in_time_training_panel(spark, data_dir)
    assert collect_rows(panel_df) == [
        (date(2024, 8, 31), "A", 11, 1, 0, 1, 11, "New (0-3mo)", "Unlimited", 0)
    ]


def test_return_rates_cover_all_observable_weeks(spark, folder):
    # A returns after 40 days, then is absent for the 596 days up to the snapshot: 80 weeks plus the lookahead window.
    rates_df = retention.return_rate_by_absence(
        spark, folder(visits("A", "2023-01-01", "2023-02-10"))
    )
    assert sorted(collect_rows(rates_df)) == [
        (1, 2, 0, 0.0),
        *((week, 2, 1, 0.5) for week in range(2, 6)),
        *((week, 1, 0, 0.0) for week in range(6, 81)),
    ]


def test_mistyped_ids_are_repaired_only_when_match_is_unambiguous(spark, folder):
    ts_by_id = {
        "ab7": "2024-05-01",
        " AB7": "2024-06-01",
        "00ab7": "2024-04-01",
        "42": "2024-04-01",
        "X1": "2024-04-01",
    }
    data_dir = folder(
        [visit for member, ts in ts_by_id.items() for visit in visits(member, ts)],
        memberships=list(map(membership, ["ab7", "0042", "x1", "0x1"])),
    )
    assert sorted(collect_rows(auditing.member_id_repairs(spark, data_dir))) == [
        (" AB7", "ab7", 1, at("2024-06-01"), True),
        ("00ab7", "ab7", 1, at("2024-04-01"), False),
        ("42", "0042", 1, at("2024-04-01"), True),
    ]


def test_detects_roster_status_conflicts(spark, folder):
    roster = [
        membership("A", end="2024-09-01"),
        membership("B", status=" Cancelled"),
        membership("C", status="Cancelled", cancel="2024-12-01"),
        membership("D"),
    ]
    data_dir = folder(
        [visit for member in "ABCD" for visit in visits(member, "2024-09-18")],
        memberships=roster,
    )
    assert sorted(collect_rows(auditing.roster_status_conflicts(spark, data_dir))) == [
        ("A", "active_but_ended", "active", at("2024-09-01"), 10),
        ("B", "ended_without_date", " cancelled", None, 10),
    ]


def test_counts_exact_duplicates_and_repeat_scans(spark, folder):
    timestamps = [
        f"2024-03-05 {time}"
        for time in ("06:00:00", "06:00:00", "06:05:00", "06:10:01", "23:59:00")
    ]
    data_dir = folder(
        [
            *visits("A", *timestamps, "2024-03-06 00:01:00"),
            *visits("B", timestamps[0], timestamps[3]),
        ]
    )
    report_df = auditing.repeat_scan_report(spark, data_dir)
    assert sorted(collect_rows(report_df)) == [
        ("2024-03", 8, 1, 1, 0.25),
        ("2024-09", 1, 0, 0, 0.0),
    ]


def test_streaks_span_year_boundary_and_break_ties_by_recency(spark, folder):
    data_dir = folder(
        visits(
            "A",
            "2023-12-31",
            "2024-01-01",
            "2024-03-04",
            "2024-03-17",
            "2024-09-16",
            "2024-09-22",
        )
    )
    assert collect_rows(members.attendance_streaks(spark, data_dir)) == [
        ("A", 5, 3, 2, date(2024, 3, 4), 1)
    ]


def test_engagement_gap_stats_for_one_three_and_twenty_day_gaps(spark, folder):
    data_dir = folder(
        visits(
            "A",
            "2024-08-01",
            "2024-08-01 18:00:00",
            "2024-08-02",
            "2024-08-05",
            "2024-08-25",
        )
    )
    assert collect_rows(members.engagement_gaps(spark, data_dir)) == [
        ("A", 4, 8.0, 3.0, 20, 1, 34, True)
    ]


def test_survival_accounts_for_right_censored_members(spark, folder):
    roster = [
        membership("A", cancel="2024-01-11"),
        membership("B", since="2024-09-08"),
        membership("C", cancel="2024-05-01", end="2024-01-31"),
        membership("D"),
    ]
    data_dir = folder(
        [visit for member in "ABCD" for visit in visits(member, "2024-09-10")],
        memberships=roster,
    )
    survival_rows = collect_rows(retention.membership_survival(spark, data_dir))
    assert_same_rows(
        survival_rows, [("Unlimited", 10, 4, 1, 0.75), ("Unlimited", 30, 2, 1, 0.375)]
    )


def test_checkins_are_attributed_to_plan_effective_on_checkin_date(spark, folder):
    roster = [
        membership("A", "8x/month", "2024-03-02", end="2024-03-10"),
        membership("A", since="2024-03-20"),
    ]
    checkins = visits(
        "A",
        "2024-03-01",
        "2024-03-02",
        "2024-03-10 23:00:00",
        "2024-03-11",
        "2024-03-19",
        "2024-03-20",
    )
    assert sorted(
        collect_rows(
            retention.checkins_by_plan_in_force(
                spark, folder(checkins, memberships=roster)
            )
        )
    ) == [
        ("2024-03", "Limited", 2, 1),
        ("2024-03", "Uncovered", 3, 1),
        ("2024-03", "Unlimited", 1, 1),
        ("2024-09", "Not on roster", 1, 1),
    ]


def test_feature_drift_when_second_member_joins(spark, folder):
    data_dir = folder(
        [*visits("A", "2024-07-01"), *visits("B", "2024-07-10", "2024-07-12")]
    )
    drift_df = retention.feature_drift(spark, data_dir)
    assert_same_rows(
        [row[1:] for row in collect_rows(drift_df) if row[0] == date(2024, 7, 13)],
        [
            ("days_since_last_checkin", 5.0, 6.5, 0.5),
            ("attend_recent_28", 1.0, 1.5, 0.5),
            ("attend_prior_29_84", 0.0, 0.0, 0.0),
            ("lifetime_attend", 1.0, 1.5, 0.5),
            ("tenure_days", 5.0, 7.5, 0.5),
        ],
    )


def test_backtest_tracks_thirty_day_outcomes_for_listed_and_unlisted_members(
    spark, folder
):
    scored_on = date(2024, 8, 3)
    data_dir = folder(
        [
            *visits("A", "2024-07-04", "2024-09-02"),
            *visits("B", "2024-07-04", "2024-09-02 00:00:01"),
            *visits("C", "2024-07-04"),
        ],
        memberships=[
            membership("A"),
            membership("B", cancel="2024-09-02"),
            membership("C", cancel="2024-08-03"),
        ],
        external_scores=[
            ("A", scored_on, 0.9),
            ("B", scored_on, 0.5),
            ("C", scored_on, 0.1),
        ],
    )
    backtest_df = contacts.outreach_backtest(
        spark, data_dir, settings=Settings(outreach=OutreachPolicy(size=1))
    )
    assert sorted(collect_rows(backtest_df)) == [
        (scored_on, False, 2, 1, 1, 0, 0.0),
        (scored_on, True, 1, 0, 0, 1, 1.0),
    ]


def test_retail_spend_deduplicates_receipts_and_subtracts_refunds(spark, folder):
    receipts = [
        (1, "2024-09-18", 30),
        (1, "2024-09-18", 30),
        (2, "2024-09-25", -10),
        (3, "2024-08-01", 16),
    ]
    receipts += [
        (4, "2024-07-01", 4),
        (5, "2024-01-01", 40),
        (6, "2024-09-28 09:00:00", 99),
    ]
    purchases = [
        (receipt_id, "A", at(ts), Decimal(amount), "Towel")
        for receipt_id, ts, amount in receipts
    ]
    spend_df = members.retail_spend_features(
        spark, folder(visits("A", "2024-09-01"), retail_purchases=purchases)
    )
    assert collect_rows(spend_df) == [("A", 20, 16, 40, 80, 3.0, 2.5, 0.25, 10)]
