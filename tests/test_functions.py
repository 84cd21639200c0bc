"""Tests for column expressions against hand-computed expected values."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.functions import bands, plan_names, risk, text, times
from holdfast.runtime import create_small_df
from tests.awkward_data import UNPARSEABLE_TIMESTAMPS
from tests.support import at


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, data_type, expected):
        input_df = create_small_df(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        results = [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_outputs


def test_supported_timestamp_formats_parse_as_wall_clock_time(check):
    valid_cases = {
        "2024-03-05 06:21:09": at("2024-03-05 06:21:09"),
        " 2024-03-05T06:21:09  ": at("2024-03-05 06:21:09"),
        "3/5/2024 6:21": at("2024-03-05 06:21"),
        "03/05/2024": at("2024-03-05"),
        "2024-03-10 02:30:00": at(
            "2024-03-10 02:30"
        ),  # Falls in the session time zone's DST gap.
        "1678-01-01": at("1678-01-01"),
        "12/31/2261 23:59": at("2261-12-31 23:59"),
    }
    check(
        lambda _: times.parse_time("value"),
        "string",
        valid_cases | dict.fromkeys(UNPARSEABLE_TIMESTAMPS),
    )


def test_fuzzed_timestamps_match_strict_python_parsing(check):
    def parse_strict(value):
        try:
            ts = at(value.strip(" "))
        except ValueError:
            return None
        canonical_forms = (f"{ts:%Y-%m-%d %H:%M:%S}", f"{ts:%Y-%m-%dT%H:%M:%S}")
        return (
            ts
            if value.strip(" ") in canonical_forms and 1678 <= ts.year <= 2261
            else None
        )

    # Fuzz a valid timestamp by deleting up to three characters and inserting the same number at random.
    rng, fuzzed_values = random.Random(2), set()
    for _ in range(60_000):
        characters = list("2024-03-05 06:01:09")
        for _ in range(rng.randint(1, 3)):
            del characters[rng.randrange(19)]
            characters.insert(rng.randrange(19), rng.choice("00112369 -:.+TZ\t"))
        fuzzed_values.add("".join(characters))
    expected = {value: parse_strict(value) for value in fuzzed_values}
    assert sum(map(bool, expected.values())) > 100
    check(lambda _: times.parse_time("value"), "string", expected)


def test_extra_timestamp_formats_are_tried_after_defaults(check):
    expected = {
        "3/10/2024 2:30 AM": at("2024-03-10 02:30"),
        "5.3.2024": at("2024-03-05"),
        "5/3/2024": at("2024-05-03"),
    }
    check(
        lambda _: times.parse_time("value", ["M/d/yyyy h:mm a", "d.M.yyyy"]),
        "string",
        expected | {"soon": None},
    )


def test_future_timestamps_are_clamped_to_today(check):
    expected = {
        at("2024-10-01 23:59:59"): at("2024-10-01 23:59:59"),
        at("2024-10-02 00:00:00"): at("2024-10-01 00:00:00"),
        at("2030-01-01 07:30:00"): at("2024-10-01 07:30:00"),
    }
    check(
        lambda ts: times.clamp_to_today(ts, date(2024, 10, 1)),
        "timestamp_ntz",
        expected,
    )


def test_full_days_are_24_hour_periods_across_dst_transition(check):
    expected = {
        at("2024-03-10 18:00"): 0,
        at("2024-03-10 00:00"): 1,
        at("2024-03-09 00:00:01"): 1,
    }
    check(
        lambda ts: times.full_days_between(ts, times.midnight(date(2024, 3, 11))),
        "timestamp_ntz",
        expected,
    )


def test_weeks_start_on_monday_before_and_after_epoch(check):
    expected = {
        date(1969, 12, 28): date(1969, 12, 22),
        date(1970, 1, 1): date(1969, 12, 29),
        date(2023, 12, 31): date(2023, 12, 25),
        date(2024, 1, 1): date(2024, 1, 1),
    }
    check(lambda day: times.week_start(times.week_number(day)), "date", expected)


def test_plan_classification_with_both_rule_sets(check):
    expected = {
        None: ["Other", "Other"],
        "": ["Other", "Other"],
        "none": ["Other", "Other"],
        "VIP Staff": ["Coach/Staff", "Coach/Staff"],
        "\tCOACH\xa0": ["Coach/Staff", "Coach/Staff"],
        "Head Coach": ["Other", "Coach/Staff"],
        "VIP Coach": ["Other", "Coach/Staff"],
        "Coach Unlimited": ["Unlimited", "Coach/Staff"],
        "Competitor": ["Other", "Coach/Staff"],
        "VIP": ["Unlimited", "Other"],
        "$99/month": ["Limited", "Other"],
        "3\xa0x week": ["Limited", "Limited"],
        "8 classes / month": ["Limited", "Limited"],
        "15xtra": ["Limited", "Other"],
        "10 visits": ["Other", "Limited"],
        "Box2x": ["Other", "Other"],
        "Limited": ["Other", "Other"],
    }
    check(
        lambda plan: F.array(
            plan_names.classify_plan(plan), plan_names.classify_plan_by_keywords(plan)
        ),
        "string",
        expected,
    )


def test_tenure_buckets_include_lower_bound(check):
    new, early, established, long_term = bands.TENURE_BANDS
    expected = {
        None: new,
        89: new,
        90: early,
        179: early,
        180: established,
        364: established,
        365: long_term,
    }
    check(
        lambda tenure: bands.band_label(tenure, bands.TENURE_BANDS), "bigint", expected
    )


def test_title_case_matches_python(check):
    names = [
        "open-gym",
        "HIIT 45",
        "élan FLOW ",
        "o'neil's 2nd",
        "ΟΣ ΟΔΟΣ",
        "岚a砾B",
        "",
        " ",
    ]
    check(text.title_case, "string", {name: name.title() for name in names})


def test_risk_tiers_include_upper_bound(check):
    expected = {
        -1.0: "Low",
        0.3: "Low",
        0.5: "Medium",
        0.7: "High",
        0.701: "Very High",
        None: None,
        float("inf"): None,
    }
    check(risk.risk_tier, "double", expected)


def test_risk_text_matches_python_float_rounding(check):
    expected = {i / 1000: f"{i / 1000:.2f}" for i in range(1, 1001)}
    expected |= {
        -0.0: "0.00",
        -0.3: "0.00",
        1.2: "1.00",
        None: None,
        float("nan"): None,
    }
    check(risk.risk_text, "double", expected)
