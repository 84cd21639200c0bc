"""Timezone-naive timestamp parsing and date arithmetic, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.text import quoted_name

TIMESTAMP_NTZ = "timestamp_ntz"

# Timestamp formats used in exports. Years outside 1678 to 2261 are sentinel values, such as 9999-12-31.
_YEAR = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"
_YEAR_FIRST = rf"\A{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_MONTH_FIRST = rf"\A(\d\d?)/(\d\d?)/({_YEAR})((?: \d\d?:\d\d)?)\z"


def parse_time(col_name: str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` (space or ``T`` separator) and ``M/d/yyyy[ H:mm]``; other values become null.

    ``extra_formats`` are fallback Spark datetime patterns, tried in order on values that match neither format.
    """
    raw = quoted_name(col_name)
    trimmed = f"trim({quoted_name(col_name)})"
    # The first branch is a fast path for yyyy-MM-dd HH:mm:ss. Once these bytes match, the cast accepts no other
    # format. The byte checks take half as long as a regex, which matters because this runs for every check-in.
    parsed = F.expr(f"""try_cast(CASE
            WHEN octet_length({raw}) = 19 AND {raw} >= '1678' AND {raw} < '2262'
                AND substring(binary({raw}), 5, 1) = binary('-')
                AND substring(binary({raw}), 11, 1) IN (binary(' '), binary('T'))
                AND substring(binary({raw}), 14, 1) = binary(':')
                AND substring(binary({raw}), 17, 1) = binary(':')
                AND substring(binary({raw}), 19) >= binary('0') AND substring(binary({raw}), 19) <= binary('9')
                THEN {raw}
            WHEN {trimmed} RLIKE r'{_YEAR_FIRST}' THEN {trimmed}
            WHEN {trimmed} RLIKE r'{_MONTH_FIRST}' THEN regexp_replace({trimmed}, r'{_MONTH_FIRST}', '$3-$1-$2$4')
        END AS {TIMESTAMP_NTZ})""")
    return F.coalesce(
        parsed,
        *(_parse_pattern(F.trim(col_name), pattern) for pattern in extra_formats),
    )


def _parse_pattern(text: Column, pattern: str) -> Column:
    # try_to_timestamp only returns timezone-aware timestamps, so parse as UTC and add the seconds to a naive epoch.
    utc_ts = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return midnight(date(1970, 1, 1)) + F.make_dt_interval(secs=F.unix_seconds(utc_ts))


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def date_array(dates: Sequence[date]) -> Column:
    """Return ``dates`` as an array literal, typed ``array<date>`` even when empty."""
    return F.array(*map(date_literal, dates)).cast("array<date>")


def is_in_dates(col_name: str, dates: Iterable[date]) -> Column:
    """Check whether a date column is in ``dates``. Unlike ``isin``, this builds hundreds of literals in one call."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return (
        F.expr(f"{quoted_name(col_name)} IN ({literals})") if literals else F.lit(False)
    )


def midnight(day: date | Column) -> Column:
    """Return the timestamp for 00:00 on ``day``."""
    return (
        day.cast(TIMESTAMP_NTZ)
        if isinstance(day, Column)
        else F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")
    )


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.expr(f"INTERVAL '{num_days:d}' DAY")


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``. For example, 18:00 to the next midnight is 0."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def clamp_to_today(ts: Column, today: date) -> Column:
    """Clamp the date of a future timestamp to ``today``, preserving its time of day."""
    days_ahead = F.datediff(ts.cast("date"), date_literal(today))
    return F.when(ts < midnight(today) + days(1), ts).otherwise(
        ts - F.make_dt_interval(days_ahead)
    )


def just_before(ts: Column) -> Column:
    """Return ``ts`` minus one microsecond."""
    return ts - F.expr("INTERVAL '0.000001' SECOND")


def ceil_to_date(ts: Column) -> Column:
    """Return the date of the first midnight at or after ``ts``, which is the earliest snapshot that includes it."""
    return F.date_add(just_before(ts).cast("date"), 1)


def day_number(ts: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(ts.cast("date"))


def week_number(ts: Column) -> Column:
    """Return the Monday-to-Sunday week index, where week 0 starts on 1969-12-29."""
    return F.floor((day_number(ts) + 3) / 7).cast("int")


def week_start(week: Column) -> Column:
    """Convert a ``week_number`` to the date of its Monday."""
    return F.date_from_unix_date(week * 7 - 3)


def month_number(ts: date | Column) -> Column:
    """Return the number of calendar months since January of year 0, so that months can be subtracted."""
    day = ts.cast("date") if isinstance(ts, Column) else date_literal(ts)
    return F.year(day) * 12 + F.month(day) - 1


def month_label(month: Column) -> Column:
    """Format a ``month_number`` as a label such as ``2024-03``."""
    return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)


def quarter_label(quarter: Column) -> Column:
    """Format a quarter index (``month_number // 3``) as a label such as ``2024-Q1``."""
    return F.format_string("%04d-Q%d", F.floor(quarter / 4), quarter % 4 + 1)
