"""Parse studio CSV exports from a table with one row per file: ``folder_id``, ``file_name``, ``content``.

Spark's CSV reader applies one header to all files, but each of these files has its own. Records are therefore
extracted with regular expressions, and headers are resolved once per file and attached to that file's records.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import date_literal
from holdfast.functions.windows import SnapshotWindows
from holdfast.operators import labels
from holdfast.operators.features import as_visits, member_activity, with_membership
from holdfast.operators.joins import skew_aware_join
from holdfast.settings import ActivityRules
from holdfast.sources.headers import ATTENDANCE, MEMBERS, ExportLayout

FOLDER_MEMBER_KEY = ("folder_id", "member_id")
OK = "ok"

RECORDS_PER_CHUNK = 10_000

# A field is an optional quoted section followed by plain text; an unclosed quote is treated as plain text.
# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)"


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _headers() -> Column:
    return F.transform(
        _fields(F.regexp_extract("content", _CSV_RECORD_PATTERN, 1)), _unquote
    )


def _missing(indices: Column, layout: ExportLayout) -> Column:
    missing_fields = (
        F.when(indices[layout.fields.index(name)].isNull(), name)
        for name in sorted(layout.required)
    )
    return F.concat_ws(",", *missing_fields)


def _with_headers(files: DataFrame, layout: ExportLayout) -> DataFrame:
    """Filter to the layout's files and add ``headers``, column indices (``places``) and ``missing`` required fields."""
    return (
        files.filter(F.col("file_name") == layout.file_name)
        .withColumn("headers", _headers())
        # Wrap in a generator so that downstream filters don't re-evaluate the header resolution.
        .withColumn("places", F.stack(F.lit(1), layout.places(F.col("headers"))))
        .withColumn("missing", _missing(F.col("places"), layout))
    )


def build_header_map(files: DataFrame, layout: ExportLayout) -> DataFrame:
    """Map each ``field`` of the layout to its source header and column index per file, or to nulls if unmatched."""
    index_by_field = F.map_from_arrays(F.lit(layout.fields), "places")
    return (
        _with_headers(files, layout)
        .select(
            "folder_id",
            "file_name",
            "headers",
            F.explode(index_by_field).alias("field", "place"),
        )
        .select(
            "folder_id",
            "file_name",
            "field",
            F.get("headers", "place").alias("source_header"),
            F.col("place").cast("long").alias("column_index"),
        )
    )


def find_invalid_files(files: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return the layout's files that are missing a required column, along with their actual headers."""
    invalid_files = _with_headers(files, layout).filter("missing != ''")
    return invalid_files.select(
        "folder_id", "file_name", F.col("missing").alias("missing_columns"), "headers"
    )


def parse_records(
    files: DataFrame, layout: ExportLayout, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Parse the layout's valid files into string columns with standard names, plus ``file_position``.

    Empty lines are skipped, missing trailing fields and ``null_tokens`` become null, and extra fields are ignored.
    Each file is a single value, so one task splits it into records, which are then repartitioned in chunks
    before their fields are parsed.
    """
    records = F.posexplode(
        F.regexp_extract_all("content", F.lit(_CSV_RECORD_PATTERN))
    ).alias("file_position", "record")
    values = (
        _unquote(F.get("fields", F.col("places")[index])).alias(name)
        for index, name in enumerate(layout.fields)
    )
    return (
        _with_headers(files, layout)
        .filter("missing = ''")
        .select("folder_id", "places", records)
        .filter("file_position > 0")
        .repartition("folder_id", F.floor(F.col("file_position") / RECORDS_PER_CHUNK))
        .withColumn("fields", F.stack(F.lit(1), _fields(F.col("record"))))
        .select("folder_id", "file_position", *values)
        .replace(dict.fromkeys(null_tokens), subset=list(layout.fields))
    )


def validate_folders(files: DataFrame, checkins: DataFrame) -> DataFrame:
    """Return each folder's validation status (``verdict``), headers, latest check-in and check-in count."""
    layouts = {"attendance": ATTENDANCE, "roster": MEMBERS}
    header_cols = {
        f"{kind}_headers": F.when(
            F.col("file_name") == layouts[kind].file_name, _headers()
        )
        for kind in layouts
    }
    folders = (
        files.withColumns(header_cols)
        .groupBy("folder_id")
        .agg(*(F.max(name).alias(name) for name in header_cols))
    )
    for kind, layout in layouts.items():
        headers = F.col(f"{kind}_headers")
        folders = folders.withColumn(
            "places", F.stack(F.lit(1), layout.places(headers))
        )
        folders = folders.withColumn(
            f"{kind}_missing",
            F.when(headers.isNotNull(), _missing(F.col("places"), layout)),
        )

    attendance_missing = F.col("attendance_missing")
    roster_missing = F.col("roster_missing")
    status = (
        F.when(attendance_missing.isNull(), "no_attendance_file")
        .when(attendance_missing != "", "attendance_columns_missing")
        .when(roster_missing != "", "roster_id_missing")
        .when(F.col("latest_checkin").isNull(), "no_valid_checkins")
        .otherwise(OK)
    )
    checkin_stats = checkins.groupBy("folder_id").agg(
        F.max("class_ts").alias("latest_checkin"), F.count("*").alias("checkins")
    )
    missing_columns = F.when(attendance_missing != "", attendance_missing).when(
        attendance_missing == "", roster_missing
    )
    return folders.join(checkin_stats, "folder_id", "left").select(
        "folder_id",
        status.alias("verdict"),
        F.coalesce(missing_columns, F.lit("")).alias("missing_columns"),
        roster_missing.isNotNull().alias("has_roster"),
        "attendance_headers",
        "roster_headers",
        "latest_checkin",
        "checkins",
    )


def build_training_sets(
    folders: DataFrame,
    checkins: DataFrame,
    memberships: DataFrame,
    max_date: date,
    rules: ActivityRules,
) -> DataFrame:
    """Build a labelled snapshot for each folder that passed ``validate_folders``.

    Each snapshot is taken as of the folder's latest check-in date, capped at ``max_date``.
    """
    windows = SnapshotWindows.on(
        F.least(F.col("latest_checkin").cast("date"), date_literal(max_date)), rules
    )
    valid_folders = folders.filter(F.col("verdict") == OK).select(
        "folder_id", "has_roster", *windows.columns()
    )
    row_counts = folders.select("folder_id", F.col("checkins").alias("rows"))
    visits = as_visits(
        skew_aware_join(checkins, valid_folders, "folder_id", row_counts=row_counts),
        rules,
    )
    activity = member_activity(
        visits,
        SnapshotWindows.per_row(),
        keys=[*FOLDER_MEMBER_KEY, "snapshot_as_of", "has_roster"],
    )
    label_mode = F.when(F.col("has_roster"), labels.ROSTER_MODE).otherwise(
        labels.NO_ROSTER_MODE
    )
    labelled = labels.build_training_set(
        with_membership(activity, memberships, FOLDER_MEMBER_KEY)
    )
    return labelled.withColumn("label_mode", label_mode)
