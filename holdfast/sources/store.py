"""File-based storage for job results.

Dated results are stored in ``<table>/snapshot_date=<date>`` and undated ones in ``<table>/current``. A result is
committed only once its ``_SUCCESS`` file exists, so an interrupted job never exposes a partial table. Output is
staged and published only when complete, so a rerun that fails or is killed leaves the previous result readable
(see ``drafts``).
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.text import quoted_name
from holdfast.functions.times import date_literal
from holdfast.runtime import new_scratch_path, create_small_df
from holdfast.sources import drafts, files

DATE_COLUMN = "snapshot_date"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}
_READ_OPTIONS = {
    "parquet": {},
    # With a null sentinel that never occurs in the data, an empty field reads as null and "" as an empty string.
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\uffff"},
    "json": {},
}


@dataclass(frozen=True)
class Table:
    """A stored table's name, schema, file format and sort order.

    With ``has_copies``, rows with duplicate sort keys may be split across tasks using input position as a tiebreaker.
    The input must then be read directly from files, so that positions are deterministic across task retries.
    """

    name: str
    columns: str
    format: str = "parquet"
    order: tuple[str, ...] = ()
    has_copies: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def project(self, df: DataFrame, *leading_cols: Column) -> DataFrame:
        """Select ``leading_cols`` followed by the table's columns in schema order."""
        return df.select(*leading_cols, *map(quoted_name, self.schema.names))

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format(self.format)
            .schema(self.columns)
            .options(**_READ_OPTIONS[self.format])
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.format).options(**_WRITE_OPTIONS[self.format])
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


class DatedResult(NamedTuple):
    """A stored result and its snapshot date."""

    day: date
    rows: DataFrame


class Store:
    """Reads and writes results under ``root``, or under a new scratch directory if none is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "store")

    def path(self, name: str, day: date | None = None) -> str:
        """Return the directory path for a result."""
        return f"{self.root}/{name}/{f'{DATE_COLUMN}={day}' if day else 'current'}"

    def has(self, table: Table, day: date | None = None) -> bool:
        """Return whether a committed result exists."""
        return (
            drafts.find_published_path(self.spark, self.path(table.name, day))
            is not None
        )

    def locate(self, name: str, day: date | None = None) -> str:
        """Return the directory from which to read a committed result."""
        if published_path := drafts.find_published_path(
            self.spark, self.path(name, day)
        ):
            return published_path
        raise FileNotFoundError(
            f"No complete result is stored in {self.path(name, day)}."
        )

    def dates(self, table: Table) -> list[date]:
        """Return the dates of the committed partitions in ascending order."""
        partitions = drafts.list_published_partitions(
            self.spark, f"{self.root}/{table.name}", f"{DATE_COLUMN}="
        )
        return [date.fromisoformat(day) for day in partitions]

    def put(self, table: Table, df: DataFrame, day: date | None = None) -> DataFrame:
        """Overwrite a result, even if ``df`` is empty, and return the stored rows."""
        if table.has_copies:
            df = df.withColumn("_place", F.monotonically_increasing_id()).orderBy(
                *table.order, "_place"
            )
        elif table.order:
            df = df.orderBy(*table.order)
        with drafts.replacing(self.spark, self.path(table.name, day)) as staging_path:
            table.writer(table.project(df)).save(staging_path)
        return self.get(table, day)

    def put_as(self, name: str, df: DataFrame, day: date | None = None) -> DataFrame:
        """Write a Parquet table with ``put``, using the schema of ``df``."""
        return self.put(Table(name, df.schema.toDDL()), df, day)

    def put_record(
        self, table: Table, values: Sequence, day: date | None = None
    ) -> DataFrame:
        """Write a single-row table with ``put``."""
        return self.put(
            table, create_small_df(self.spark, [values], table.columns), day
        )

    def put_dates(
        self,
        table: Table,
        df: DataFrame,
        dated_by: str = DATE_COLUMN,
        expected: Iterable[date] = (),
    ) -> DataFrame:
        """Overwrite every date partition present in ``df`` in a single pass, and return the stored rows.

        An ``expected`` date with no rows gets an empty partition. Sorted tables are written as one file per date,
        so they must be small.
        """
        df = table.project(df, F.col(dated_by).alias(DATE_COLUMN))
        if table.order:
            df = df.repartition(DATE_COLUMN).sortWithinPartitions(
                DATE_COLUMN, *table.order
            )
        staging_path = drafts.new_staging_path(f"{self.root}/{table.name}")
        prefix = f"{DATE_COLUMN}="
        table.writer(df).partitionBy(DATE_COLUMN).save(staging_path)

        partitions = (
            name
            for name in files.children(self.spark, staging_path)
            if name.startswith(prefix)
        )
        written_dates = {
            date.fromisoformat(name.removeprefix(prefix)) for name in partitions
        }
        for day in written_dates:
            drafts.publish(
                self.spark, f"{staging_path}/{prefix}{day}", self.path(table.name, day)
            )
        for day in set(expected) - written_dates:
            self.put(table, self.empty(table), day)
        return self.get_dates(table, sorted(written_dates)).withColumnRenamed(
            DATE_COLUMN, dated_by
        )

    def get(self, table: Table, day: date | None = None) -> DataFrame:
        """Read a committed result."""
        return table.reader(self.spark).load(self.locate(table.name, day))

    def get_dates(self, table: Table, days: Sequence[date]) -> DataFrame:
        """Read the stored partitions for ``days``, with ``snapshot_date`` first, without listing other partitions."""
        if not days:
            return self.empty(table).select(
                date_literal(date.min).alias(DATE_COLUMN), "*"
            )
        by_parent = groupby(
            sorted(self.locate(table.name, day) for day in days), posixpath.dirname
        )
        dfs = (
            table.reader(self.spark).load(list(paths), basePath=parent)
            for parent, paths in by_parent
        )
        return reduce(
            DataFrame.union,
            (table.project(df, F.col(DATE_COLUMN).cast("date")) for df in dfs),
        )

    def serve(self, *tables: Table, wanted: date | None = None) -> DatedResult | None:
        """Return the snapshot for ``wanted`` if it exists, otherwise the latest, even if it is after ``wanted``.

        ``tables`` are variants of the same table in order of preference; the first with any snapshot is used.
        """
        for table in tables:
            if stored_dates := self.dates(table):
                day = wanted if wanted in stored_dates else stored_dates[-1]
                return DatedResult(day, self.get(table, day))
        return None

    def serve_rows(self, *tables: Table, wanted: date) -> DatedResult | None:
        """Return a non-empty snapshot for ``wanted`` from any of ``tables``, otherwise the latest non-empty one."""
        candidates = [(day, table) for table in tables for day in self.dates(table)]
        candidates.sort(
            key=lambda candidate: (candidate[0] == wanted, candidate[0]), reverse=True
        )
        results = (DatedResult(day, self.get(table, day)) for day, table in candidates)
        return next((result for result in results if not result.rows.isEmpty()), None)

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_small_df(self.spark, [], table.columns)
