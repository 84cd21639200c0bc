"""Helpers for building test inputs and comparing results against reference implementations."""

import math
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.operators import joins, uploads
from holdfast.plans import sql
from holdfast.sources.batches import BatchTable

_TIMESTAMP = pa.timestamp("us")
_STRING_LIST = pa.list_(pa.string())


def _string_fields(*names):
    return dict.fromkeys(names, pa.string())


SCHEMAS = {
    "attendance": {
        **_string_fields("member_id", "class_ts", "class_type"),
        "received_at": _TIMESTAMP,
    },
    "memberships": {
        **_string_fields(
            "member_id",
            "status",
            "plan",
            "member_since",
            "plan_cancel_date",
            "plan_end_date",
        ),
        **_string_fields("first_name", "last_name"),
        "received_at": _TIMESTAMP,
    },
    "retail_purchases": {
        "purchase_id": pa.int64(),
        "member_id": pa.string(),
        "purchased_at": _TIMESTAMP,
        "amount": pa.decimal128(10, 2),
        "product": pa.string(),
    },
    "external_scores": {
        "member_id": pa.string(),
        "scored_on": pa.date32(),
        "score": pa.float64(),
    },
    "export_files": {"folder_id": pa.int64(), **_string_fields("file_name", "content")},
    "run_metadata": _string_fields("file_name", "body"),
    "model_archive": {
        "trained_on": pa.date32(),
        "numeric_features": _STRING_LIST,
        "categorical_features": pa.list_(
            pa.struct({"feature": pa.string(), "categories": _STRING_LIST})
        ),
        "slot_importances": pa.list_(pa.float64()),
    },
}

at = datetime.fromisoformat


@contextmanager
def as_if_large(spark):
    """Simulate large tables: disable shuffle partition coalescing and salt hot keys instead of broadcasting them."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as monkeypatch, ExitStack() as stack:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_LANE", 20)
        monkeypatch.setattr(uploads, "RECORDS_PER_CHUNK", 5)
        for key, value in overrides.items():
            spark.conf.set(key, value)
            stack.callback(spark.conf.unset, key)
        yield


def write_tables(data_dir, **tables):
    """Write lists of tuples as raw Parquet tables and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def run_query(data_dir, query):
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                conn.read_parquet(str(path)).create_view(name)
        return conn.sql(query).to_arrow_table()


def run_reference_sql(data_dir, name):
    """Run the reference SQL for the named job or step."""
    return run_query(data_dir, sql.load_statement(name))


def collect_rows(result):
    """Collect a Spark DataFrame or Arrow table as a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_by_member(df, *columns):
    """Map each member ID to its column value, or to a tuple if multiple columns are given."""
    rows = collect_rows(df.select("member_id", *columns))
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}


def _sort_key(row):
    return [
        repr(round(value, 7) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def _is_same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(left) == len(right) and all(
            map(_is_same, left, right)
        ), f"{left} != {right}"


def assert_matches_reference_sql(result, data_dir, name):
    """Assert that a Spark DataFrame or Arrow table matches the columns and rows of the job's reference SQL."""
    expected = run_reference_sql(data_dir, name)
    assert result.schema.names == expected.schema.names
    assert_same_rows(collect_rows(result), collect_rows(expected))


def average_precision(labels, scores):
    """Compute average precision, using each positive example's score as an inclusive threshold."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    predicted_positive = scores >= scores[labels == 1, None]
    return (
        float(np.mean(predicted_positive @ labels / predicted_positive.sum(axis=1)))
        if labels.any()
        else 0.0
    )


def get_file_mtimes(directory):
    """Map each file path under `directory` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def fail_after_writing(monkeypatch, failing_batch):
    """Inject a failure after `failing_batch` is written but before the job commits it."""
    original_write = BatchTable.write

    def write_and_fail(table, rows, batch):
        result = original_write(table, rows, batch)
        if batch == failing_batch:
            raise RuntimeError("stopped on purpose")
        return result

    monkeypatch.setattr(BatchTable, "write", write_and_fail)
