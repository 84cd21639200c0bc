"""Test snapshot date inference from the attendance log. All check-ins are synthetic."""

from datetime import date

import pytest

from holdfast.plans.inputs import Inputs
from holdfast.settings import DEFAULTS
from tests.support import at, write_tables

DAY = DEFAULTS.snapshot_cap
OLD_ROWS = [
    (f"M{i}", "2024-07-06 06:00:00", "Row", at("2024-07-07")) for i in range(500)
]
NEW_ROW = ("A", "2024-09-29 06:00:00", None, at("2024-09-29 07:00:00"))
INVALID_ROWS = [
    (None, *NEW_ROW[1:]),
    ("", *NEW_ROW[1:]),
    ("A", None, *NEW_ROW[2:]),
    ("A", "soon", *NEW_ROW[2:]),
]


@pytest.fixture
def log_of(spark, tmp_path):
    def create_inputs(*parts):
        for i, rows in enumerate(parts):
            write_tables(tmp_path / "landing" / "attendance" / str(i), attendance=rows)
        return Inputs(spark, tmp_path, DEFAULTS)

    return create_inputs


def test_scan_short_circuits_once_split_reaches_snapshot_cap(log_of, tmp_path):
    inputs = log_of(OLD_ROWS, [NEW_ROW])
    old_file = tmp_path / "landing" / "attendance" / "0" / "attendance.parquet"
    old_file.write_text(
        "Damage made up for the test: reading this file would fail.".ljust(
            old_file.stat().st_size
        )
    )
    assert inputs.snapshot_date() == DAY


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        pytest.param(
            ([NEW_ROW, NEW_ROW, *OLD_ROWS], OLD_ROWS[:1], []),
            DAY,
            id="new rows in the first split",
        ),
        pytest.param(
            (OLD_ROWS, INVALID_ROWS), date(2024, 7, 6), id="only unusable new rows"
        ),
        pytest.param((OLD_ROWS, [(*NEW_ROW[:3], None)]), DAY, id="no arrival time"),
        pytest.param(
            (OLD_ROWS, [("A", "2031-01-01", None, at("2024-07-07"))]),
            DAY,
            id="wrong clock",
        ),
        pytest.param(
            (OLD_ROWS, [("A", "2024-08-01", *NEW_ROW[2:])]),
            date(2024, 8, 1),
            id="late arrival",
        ),
    ],
)
def test_snapshot_date_uses_latest_valid_checkin_across_splits(log_of, parts, expected):
    assert log_of(*parts).snapshot_date() == expected


@pytest.mark.parametrize("rows", [[], INVALID_ROWS])
def test_snapshot_date_raises_without_valid_checkins(log_of, rows):
    with pytest.raises(ValueError, match="no clean check-in"):
        log_of(rows).snapshot_date()
