"""Test name resolution, eligibility policy and rotation for contact lists. All members are synthetic."""

from dataclasses import replace
from datetime import date
from itertools import groupby

import pytest

from holdfast import OutreachPolicy, Store
from holdfast.operators import outreach
from holdfast.plans.contacts import outreach_rotation
from holdfast.runtime import create_small_df
from holdfast.settings import DEFAULTS
from holdfast.sources.catalog import CONTACT_LOG
from tests.support import (
    assert_same_rows,
    collect_by_member,
    get_file_mtimes,
    collect_rows,
    run_reference_sql,
)


def compute_expected_rotation(data_dir, list_size):
    ranking = sorted(
        collect_rows(
            run_reference_sql(data_dir, "eligible").select(
                ["scored_on", "position", "member_id", "score"]
            )
        )
    )
    last_contact, selected = {}, []
    for scored_on, candidates in groupby(ranking, key=lambda row: row[0]):
        past_cooldown = [
            row
            for row in candidates
            if (scored_on - last_contact.get(row[2], date.min)).days >= 28
        ]
        for position, (_, rank, member_id, score) in enumerate(
            past_cooldown[:list_size], 1
        ):
            last_contact[member_id] = scored_on
            selected.append((scored_on, position, member_id, score, rank))
    return selected


@pytest.mark.parametrize(
    ("tables", "size"), [("awkward_dir", 3), ("awkward_dir", 15), ("small_dir", 15)]
)
def test_rotation_matches_sequential_reference_implementation(
    spark, request, tables, size
):
    data_dir = request.getfixturevalue(tables)
    expected = compute_expected_rotation(data_dir, size)
    assert any(position != rank for _, position, _, _, rank in expected)
    settings = replace(DEFAULTS, outreach=OutreachPolicy(size=size))
    assert_same_rows(
        collect_rows(outreach_rotation(spark, data_dir, settings=settings)), expected
    )


def test_partial_rerun_uses_and_preserves_earlier_contact_log(
    spark, small_dir, tmp_path
):
    store = Store(spark, tmp_path)
    start_date = date(2024, 8, 31)
    outreach_rotation(spark, small_dir, store=store.root)
    mtimes_before = get_file_mtimes(store.path(CONTACT_LOG.name, date(2024, 8, 24)))
    rerun_df = outreach_rotation(spark, small_dir, first=start_date, store=store.root)

    expected = compute_expected_rotation(small_dir, 15)
    assert_same_rows(
        collect_rows(rerun_df), [row for row in expected if row[0] >= start_date]
    )
    assert_same_rows(
        collect_rows(store.get_dates(CONTACT_LOG, store.dates(CONTACT_LOG))), expected
    )
    assert (
        get_file_mtimes(store.path(CONTACT_LOG.name, date(2024, 8, 24)))
        == mtimes_before
    )


def test_member_name_falls_back_to_roster_then_member_id(spark):
    schema = "member_id string, first_name string, last_name string"
    members_df = create_small_df(
        spark, [("1", "\tAnn\xa0", " Ames"), ("2", " ", None), ("3", "", "")], schema
    )
    roster_df = create_small_df(
        spark, [("1", "Other", "Name"), ("2", "", "Bell"), ("2", "", "")], schema
    )
    named_df = outreach.with_member_name(members_df, roster_df)
    assert collect_by_member(named_df, "member_name") == {
        "1": "Ann Ames",
        "2": "Bell",
        "3": "3",
    }


def test_policy_filters_by_plan_recency_and_churn_status(spark):
    rows = [("early", "Limited", 20, 0), ("first", "Limited", 21, 0)]
    rows += [("last", "Unlimited", 45, 1), ("late", "Unlimited", 46, 0)]
    members_df = create_small_df(
        spark,
        rows,
        "member_id string, plan_norm string, days_since_last_checkin int, churned int",
    )

    def get_eligible_ids(**policy_kwargs):
        return set(
            collect_by_member(
                outreach.eligible(members_df, OutreachPolicy(**policy_kwargs)),
                "churned",
            )
        )

    assert get_eligible_ids() == {"first", "last"}
    assert get_eligible_ids(plans=("Unlimited",)) == {"last"}
    assert get_eligible_ids(include_churned=False) == {"first"}
