"""Split a growing raw table by arrival time into deliveries (input batches) for incremental jobs.

New rows can have any arrival time, including one in a range that was already delivered. Each split therefore writes a
ledger of row counts per arrival date. The next split takes new dates in full, and diffs dates whose count has changed
against the rows already delivered, preserving duplicates. Unchanged dates are not reprocessed.
"""

from __future__ import annotations

import json
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import flag
from holdfast.functions.times import TIMESTAMP_NTZ, is_in_dates, midnight
from holdfast.runtime import run_concurrently, materialize
from holdfast.sources import drafts, files
from holdfast.sources.raw import STREAM_SCHEMAS
from holdfast.sources.store import Store, Table

_SPLIT_PREFIX = "cut-"
_DELIVERY_PREFIX = "delivery-"
_INITIAL_LOAD_PREFIX = "first-load-"
_LEDGER_FILE = "_ledger.json"

# Each delivery is written by only a few tasks. Small row groups let many tasks read it in parallel.
_ROWS_PER_GROUP = 250_000


class Feed(NamedTuple):
    """A raw table's name, rows and arrival timestamp column.

    ``landing`` is the directory of an append-only table that grows by new files. Streaming jobs read it in place.
    """

    name: str
    rows: DataFrame
    arrival: str = "received_at"
    landing: str | None = None

    @property
    def table(self) -> Table:
        return Table(self.name, STREAM_SCHEMAS[self.name])


class Loads(NamedTuple):
    """The initial load (arrivals before ``first_date``, as of store creation) and deliveries of all other rows."""

    first_date: date
    first: DataFrame
    later: list[DataFrame]


def split_into_deliveries(
    feed: Feed,
    output_dir: str,
    num_deliveries: int,
    first_date: date | None = None,
    moved_to: str | None = None,
) -> list[str]:
    """Write all undelivered rows as ``num_deliveries`` deliveries covering equal time intervals.

    Returns the paths of all deliveries in ``output_dir``, oldest first; existing deliveries are immutable. If
    ``first_date`` is set, the first split starts with an extra delivery of the rows before that date. ``moved_to`` is
    the directory to which the caller moves consumed deliveries.
    """
    spark = feed.rows.sparkSession
    arrival_ts = F.col(feed.arrival).cast(TIMESTAMP_NTZ)
    splits = [
        f"{_SPLIT_PREFIX}{n}"
        for n in files.list_completed_partitions(spark, output_dir, _SPLIT_PREFIX)
    ]
    ledger = (
        json.loads(files.read_text(spark, f"{output_dir}/{splits[-1]}/{_LEDGER_FILE}"))
        if splits
        else {}
    )
    first_date = None if splits else first_date

    def list_deliveries(root: str, split_names: list[str]) -> list[str]:
        entries = (
            (split, name)
            for split in split_names
            for name in files.children(spark, f"{root}/{split}")
        )
        return [
            f"{root}/{split}/{name}"
            for split, name in entries
            if name.startswith(_DELIVERY_PREFIX)
        ]

    def filter_days(df: DataFrame, days: list[date]) -> DataFrame:
        return (
            df.withColumn("_day", arrival_ts.cast("date"))
            .filter(is_in_dates("_day", days))
            .drop("_day")
        )

    aggs = (
        F.count("*").alias("rows"),
        F.min(arrival_ts).alias("first"),
        F.max(arrival_ts).alias("last"),
    )
    stats = (
        feed.rows.groupBy(arrival_ts.cast("date").alias("day")).agg(*aggs).collect()
    )  # one row per calendar day
    if any(row.day is None for row in stats):
        raise ValueError(f"Every row of {feed.name} needs a {feed.arrival}.")
    changed_stats = [
        row for row in stats if row.rows != ledger.get(str(row.day), {}).get("rows")
    ]

    if changed_stats or first_date:
        df = feed.rows.to(feed.table.schema)
        split = f"{_SPLIT_PREFIX}{len(splits):08d}"
        new_df = (
            filter_days(
                df, [row.day for row in changed_stats if str(row.day) not in ledger]
            )
            if ledger
            else df
        )
        if updated_days := [row.day for row in changed_stats if str(row.day) in ledger]:
            prior_splits = sorted(
                {name for day in updated_days for name in ledger[str(day)]["cuts"]}
            )
            paths = list_deliveries(output_dir, prior_splits) + (
                list_deliveries(moved_to, prior_splits) if moved_to else []
            )
            delivered_df = feed.table.reader(spark).load(paths)
            new_df = new_df.union(
                materialize(
                    filter_days(df, updated_days).exceptAll(
                        filter_days(delivered_df, updated_days)
                    )
                )
            )

        for row in changed_stats:
            prior_splits = ledger.get(str(row.day), {}).get("cuts", [])
            ledger[str(row.day)] = {"rows": row.rows, "cuts": [*prior_splits, split]}
        with drafts.replacing(spark, f"{output_dir}/{split}") as staging_path:
            _write_deliveries(
                feed._replace(rows=new_df),
                _build_boundary_conditions(
                    arrival_ts, changed_stats, num_deliveries, first_date
                ),
                staging_path,
            )
            files.write_text(
                spark, f"{staging_path}/{_LEDGER_FILE}", json.dumps(ledger)
            )
        splits.append(split)
    return list_deliveries(output_dir, splits)


def _build_boundary_conditions(
    arrival_ts: Column, stats: list, num_deliveries: int, first_date: date | None
) -> list[Column]:
    """Build a condition for each delivery after the first that matches rows in that delivery or a later one."""
    incremental_stats = [row for row in stats if row.day >= (first_date or date.min)]
    min_ts = min((row.first for row in incremental_stats), default=datetime.max)
    max_ts = max((row.last for row in incremental_stats), default=datetime.max)
    bounds = (
        min_ts + (max_ts - min_ts) * i / num_deliveries
        for i in range(1, num_deliveries)
    )
    conditions = [
        arrival_ts > F.lit(bound.isoformat()).cast(TIMESTAMP_NTZ) for bound in bounds
    ]
    return (
        [arrival_ts >= midnight(first_date), *conditions] if first_date else conditions
    )


def _write_deliveries(feed: Feed, conditions: list[Column], output_dir: str) -> None:
    # A few concurrent filtered writes cost half as much as one partitioned write, which sorts all rows.
    delivery_index = sum(map(flag, conditions), F.lit(0))

    def write(index: int) -> None:
        writer = feed.table.writer(feed.rows.filter(delivery_index == index))
        writer.option("parquet.block.row.count.limit", _ROWS_PER_GROUP).save(
            f"{output_dir}/{_DELIVERY_PREFIX}{index:04d}"
        )

    run_concurrently(
        feed.rows.sparkSession,
        *(partial(write, index) for index in range(len(conditions) + 1)),
    )


def split_into_loads(
    store: Store, feed: Feed, first_date: date, num_deliveries: int
) -> Loads:
    """Split a feed into an initial load and incremental deliveries. Reruns use the store's original ``first_date``."""
    spark = store.spark
    arrivals_dir = f"{store.root}/arrivals/{feed.name}"
    if initial_load_dates := files.list_completed_partitions(
        spark, arrivals_dir, _INITIAL_LOAD_PREFIX
    ):
        first_date = date.fromisoformat(initial_load_dates[0])
    else:
        files.touch(
            spark,
            f"{arrivals_dir}/{_INITIAL_LOAD_PREFIX}{first_date}/{files.SUCCESS_MARKER}",
        )

    initial_df, *incremental_dfs = (
        feed.table.reader(spark).load(path)
        for path in split_into_deliveries(
            feed, arrivals_dir, num_deliveries, first_date
        )
    )
    return Loads(first_date, initial_df, incremental_dfs)
