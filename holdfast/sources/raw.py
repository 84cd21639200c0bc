"""Readers for the raw data directory, which contains Parquet tables or the CSV files of a single export."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.functions.text import quoted_name
from holdfast.sources import files
from holdfast.sources.headers import ATTENDANCE, MEMBERS, ExportLayout

log = logging.getLogger(__name__)

# Explicit schemas for the tables that are also read as streams.
STREAM_SCHEMAS = {
    "attendance": "member_id string, class_ts string, class_type string, received_at timestamp_ntz",
    "memberships": (
        "member_id string, status string, plan string, member_since string, plan_cancel_date string, "
        "plan_end_date string, first_name string, last_name string, received_at timestamp_ntz"
    ),
    "external_scores": "member_id string, scored_on date, score double",
}

_EXPORT_LAYOUTS = {"attendance": ATTENDANCE, "memberships": MEMBERS}

# Matches a line that ends inside a quoted field: zero or more complete fields followed by an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A\uFEFF?+(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def find_table(
    spark: SparkSession, data_dir: str, name: str, null_tokens: Sequence[str] = ()
) -> DataFrame | None:
    """Read a raw table from ``data_dir`` in whichever format is available, or return ``None`` if it is missing.

    Tries ``<name>.parquet``, then ``find_landing_dir``. Falls back to the exported CSV files for attendance and
    memberships, ``uploads/<folder_id>/<file>`` for ``export_files``, and ``models/<file>`` for ``run_metadata``.
    """
    if files.exists(spark, path := f"{data_dir}/{name}.parquet"):
        return spark.read.parquet(path)
    if path := find_landing_dir(spark, data_dir, name):
        return (
            spark.read.schema(STREAM_SCHEMAS[name])
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
    if name in _EXPORT_LAYOUTS and files.exists(
        spark, path := f"{data_dir}/{_EXPORT_LAYOUTS[name].file_name}"
    ):
        return read_export(spark, path, _EXPORT_LAYOUTS[name], null_tokens)
    if name == "export_files" and files.exists(spark, path := f"{data_dir}/uploads"):
        return _read_uploads(spark, path)
    if name == "run_metadata" and files.exists(spark, path := f"{data_dir}/models"):
        _, runs_df = _read_whole_files(spark, path, "*.json")
        return runs_df.select(
            F.col("path").alias("file_name"), F.col("content").alias("body")
        )
    return None


def read_table(
    spark: SparkSession, data_dir: str, name: str, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Read a required table with ``find_table``, raising ``FileNotFoundError`` if it is missing."""
    df = find_table(spark, data_dir, name, null_tokens)
    if df is None:
        raise missing_table_error(spark, data_dir, name)
    return df


def missing_table_error(
    spark: SparkSession, data_dir: str, name: str
) -> FileNotFoundError:
    """Build the error for a missing data directory or table."""
    if not files.exists(spark, data_dir):
        return FileNotFoundError(f"The data folder {data_dir} does not exist.")
    alternative = (
        f" or {_EXPORT_LAYOUTS[name].file_name}" if name in _EXPORT_LAYOUTS else ""
    )
    return FileNotFoundError(
        f"The data folder {data_dir} has no {name}.parquet{alternative}."
    )


def find_landing_dir(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return ``landing/<name>`` if the table is stored there, as an append-only set of immutable Parquet files."""
    path = f"{data_dir}/landing/{name}"
    has_landing_dir = name in STREAM_SCHEMAS and files.exists(spark, path)
    return (
        path
        if has_landing_dir and not files.exists(spark, f"{data_dir}/{name}.parquet")
        else None
    )


def read_export(
    spark: SparkSession,
    path: str,
    layout: ExportLayout,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV export, or a directory of part files with the same header, as string columns with canonical names.

    Types are not inferred, so ``007`` stays ``007``. A large file is split across tasks unless a scan finds
    a quoted line break in it. Sorting by ``file_position`` restores the export's record order.
    """
    line = F.col("value")
    is_multiline = (
        not spark.read.text(path)
        .filter(line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )
    options = {"escape": '"', "multiLine": is_multiline}
    headers = [
        header or "" for header in spark.read.options(**options).csv(path).head() or ()
    ]
    field_indices = layout.places_in(headers)
    if missing := [field for field in layout.required if field not in field_indices]:
        raise ValueError(
            f"{path} has no column for {', '.join(missing)}; its headers are {headers}."
        )

    # Using the real headers lets Spark reject mismatched part files. Duplicate headers cannot be column names.
    are_distinct = all(headers) and len({header.lower() for header in headers}) == len(
        headers
    )
    names = (
        headers
        if are_distinct
        else [f"column_{index}" for index in range(len(headers))]
    )
    schema = StructType([StructField(name, StringType()) for name in names])
    df = (
        spark.read.options(header=True, enforceSchema=not are_distinct, **options)
        .schema(schema)
        .csv(path)
    )

    def extract_field(index: int) -> Column:
        column = F.col(quoted_name(names[index]))
        return F.when(~column.isin(*null_tokens), column) if null_tokens else column

    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    fields = (
        extract_field(index).alias(field) for field, index in field_indices.items()
    )
    return df.select(*fields, position.alias("file_position"))


def _read_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Read the numbered upload folders. Nested files keep their subpath in ``file_name``, so never match an export."""
    paths_df, files_df = _read_whole_files(spark, root, "*")
    folder_id = F.regexp_extract("path", r"\A(0|-?[1-9]\d*)/", 1).try_cast("long")
    if ignored_paths := [
        row.path for row in paths_df.filter(folder_id.isNull()).take(5)
    ]:
        log.warning(
            "Files outside the numbered folders of %s are ignored, such as %s.",
            root,
            ignored_paths,
        )
    file_name = F.regexp_replace("path", r"\A[^/]*/", "").alias("file_name")
    return files_df.filter(folder_id.isNotNull()).select(
        folder_id.alias("folder_id"), file_name, "content"
    )


def _read_whole_files(
    spark: SparkSession, root: str, pattern: str
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of matching files: ``path`` (relative to ``root``) only, and ``path`` with ``content``."""
    binary_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(root)
    )
    depth = urlsplit(files.qualify_path(spark, root)).path.count("/")

    def to_relative_path(uri_col: str) -> Column:
        encoded_path = F.regexp_replace(
            uri_col, rf"\A[^:]*:(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
        )
        return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
            "path"
        )

    paths_df = files.list_input_files(binary_df).select(to_relative_path("value"))
    content_df = binary_df.select(
        to_relative_path("_metadata.file_path"), F.col("content").cast("string")
    )
    # Spark lists empty files but returns no rows for them. Add them back, as an empty upload is an error to report.
    return paths_df, content_df.unionByName(
        paths_df.join(content_df, "path", "left_anti").withColumn("content", F.lit(""))
    )
