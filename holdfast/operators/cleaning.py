"""Clean raw text rows into typed check-ins and memberships. Nothing here shuffles, so streaming jobs use it too."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from holdfast.functions.plan_names import classify_plan
from holdfast.functions.text import default_if_empty
from holdfast.functions.times import (
    TIMESTAMP_NTZ,
    days,
    midnight,
    clamp_to_today,
    parse_time,
)
from holdfast.settings import Settings

NO_MEMBER_ID = "no_member_id"
UNREADABLE_TIME = "unreadable_time"

MEMBERSHIP_DATE_COLUMNS = ("plan_cancel_date", "plan_end_date", "member_since")
MEMBERSHIP_STRING_COLUMNS = ("status", "first_name", "last_name", "plan")


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    if missing_cols := [name for name in required_cols if name not in df.columns]:
        raise ValueError(
            f"The {dataset_name} has no column {', '.join(missing_cols)}; it has {', '.join(df.columns)}."
        )


def has_member_id() -> Column:
    """Check for a non-empty member id. Ids are never normalised: case, padding and leading zeros are significant."""
    return F.col("member_id").isNotNull() & (F.col("member_id") != "")


def clean_checkins(
    raw_df: DataFrame, settings: Settings, until: date | None = None
) -> DataFrame:
    """Keep rows with a member id and a parseable timestamp, including duplicates. Other columns pass through.

    Timestamps after today are treated as clock errors and clamped to today. A missing class type gets the default.
    ``until`` excludes timestamps that no snapshot up to that date can count. If the log is already typed, this
    filter is pushed down to the scan.
    """
    checkin_ts = F.col("_time")
    time_filter = (
        (checkin_ts <= midnight(until))
        | (checkin_ts >= midnight(settings.today) + days(1))
        if until
        else checkin_ts.isNotNull()
    )
    return (
        _with_checkin_time(raw_df, settings)
        .filter(has_member_id() & time_filter)
        .withColumns(
            {
                "class_ts": clamp_to_today(checkin_ts, settings.today),
                "class_type": default_if_empty(
                    F.col("class_type"), settings.default_class_type
                ),
            }
        )
        .drop("_time")
    )


def checkin_outcomes(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Annotate every raw row with its cleaning ``outcome`` and, for valid rows, its ``clean_ts``."""
    checkin_ts = F.col("_time")
    outcome = (
        F.when(~has_member_id(), NO_MEMBER_ID)
        .when(checkin_ts.isNull(), UNREADABLE_TIME)
        .when(checkin_ts >= midnight(settings.today) + days(1), "future_moved")
        .when(F.col("class_type") != "", "kept")
        .otherwise("type_defaulted")
    )
    clean_ts = F.when(has_member_id(), clamp_to_today(checkin_ts, settings.today))
    return (
        _with_checkin_time(raw_df, settings)
        .withColumns({"outcome": outcome, "clean_ts": clean_ts})
        .drop("_time")
    )


def rejected_checkins(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows that ``clean_checkins`` rejects, unchanged, with their ``outcome``."""
    outcomes_df = checkin_outcomes(raw_df, settings)
    return outcomes_df.filter(
        F.col("outcome").isin(NO_MEMBER_ID, UNREADABLE_TIME)
    ).drop("clean_ts")


def clean_memberships(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Keep membership rows with an id, cast their columns and classify their plan. Other columns pass through.

    ``arrival`` gives the ingestion order: the file position if that column exists, otherwise the time received.
    """
    require_columns(raw_df, ["member_id"], "roster")
    valid_df = _cast_to_string(
        raw_df, ["member_id", *MEMBERSHIP_STRING_COLUMNS]
    ).filter(has_member_id())
    string_exprs = {
        name: F.coalesce(name, F.lit("")) for name in MEMBERSHIP_STRING_COLUMNS
    }
    has_file_position = "file_position" in raw_df.columns
    return valid_df.withColumns(
        {
            **string_exprs,
            **{
                name: _to_timestamp(raw_df, name, settings)
                for name in MEMBERSHIP_DATE_COLUMNS
            },
            "status": F.lower(string_exprs["status"]),
            "plan_norm": classify_plan(F.col("plan")),
            "arrival": (
                F.col("file_position")
                if has_file_position
                else _to_timestamp(raw_df, "received_at", settings)
            ),
        }
    )


def _with_checkin_time(raw_df: DataFrame, settings: Settings) -> DataFrame:
    require_columns(raw_df, ["member_id", "class_ts"], "check-in log")
    checkin_ts = _to_timestamp(raw_df, "class_ts", settings)
    if _is_string_column(raw_df, "class_ts"):
        # A generator blocks predicate pushdown. With a one-row stack, the string is parsed once instead of
        # once per downstream filter on the timestamp, which makes a scan about four times faster.
        checkin_ts = F.stack(F.lit(1), checkin_ts)
    return _cast_to_string(raw_df, ["member_id", "class_type"]).select(
        "*", checkin_ts.alias("_time")
    )


def _is_string_column(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType, StringType)


def _cast_to_string(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: (F.col(name) if name in existing_cols else F.lit(None)).cast("string")
            for name in col_names
        }
    )


def _to_timestamp(df: DataFrame, col_name: str, settings: Settings) -> Column:
    if col_name not in df.columns:
        return F.lit(None).cast(TIMESTAMP_NTZ)
    if _is_string_column(df, col_name):
        return parse_time(col_name, settings.extra_time_formats)
    return F.col(col_name).cast(TIMESTAMP_NTZ)
