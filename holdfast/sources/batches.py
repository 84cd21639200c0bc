"""Incrementally updated tables stored as plain Parquet directories.

Each batch writes only its own rows to its own directory and becomes visible once that directory is committed.
Write cost therefore scales with batch size rather than table size, writes are idempotent, and an interrupted
write leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.sources import drafts, files
from holdfast.sources.store import Store, Table

BATCH = "batch"
_DELTA_PREFIX = "batch-"
_COMPACTED_PREFIX = "through-"

Transform = Callable[[DataFrame], DataFrame]


def upsert_by(*key_cols: str) -> Transform:
    """Return an upsert transform in which a batch's rows for a key replace all earlier rows for that key."""

    def keep_latest_per_key(df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(Window.partitionBy(*key_cols).orderBy(F.desc(BATCH)))
        return df.withColumn("_age", batch_rank).filter("_age = 1").drop("_age")

    return keep_latest_per_key


class BatchTable:
    """A merge-on-read table of numbered batches, merged by ``fold`` or simply appended if none is given.

    The table is compacted after ``compact_after`` batches, so a read never opens more than that many
    directories. Each row's batch ID is stored in the ``batch`` column.
    """

    def __init__(
        self,
        store: Store,
        table: Table,
        fold: Transform | None = None,
        compact_after: int = 16,
    ):
        self.store = store
        self.folder = f"{store.root}/{table.name}"
        self.table = replace(table, columns=f"{table.columns}, {BATCH} bigint")
        self.fold = fold
        self.compact_after = compact_after

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return self._latest(_DELTA_PREFIX, None)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a new batch or overwrite the latest one, and return the stored rows."""
        if batch_id < self.last_batch():
            raise ValueError(
                f"{self.folder} already holds batches after number {batch_id}."
            )
        written_df = self._save(
            df.withColumn(BATCH, F.lit(batch_id).cast("long")),
            self._path(_DELTA_PREFIX, batch_id),
        )
        if len(self._parts(batch_id)) > self.compact_after:
            self._save(
                self.read(through=batch_id), self._path(_COMPACTED_PREFIX, batch_id)
            )
        return written_df

    def read(
        self, through: int | None = None, narrow: Transform | None = None
    ) -> DataFrame:
        """Read the table, optionally as of batch ``through``. ``narrow`` may filter out entire keys before merging."""
        paths = self._parts(through)
        df = narrow(self._load(paths)) if narrow else self._load(paths)
        return self.fold(df) if self.fold and len(paths) > 1 else df

    def unfolded(self) -> DataFrame:
        """Return the stored rows without merging, for callers that aggregate them anyway."""
        return self._load(self._parts(None))

    def _load(self, paths: list[str]) -> DataFrame:
        return (
            self.table.reader(self.store.spark).load(paths)
            if paths
            else self.store.empty(self.table)
        )

    def _save(self, df: DataFrame, path: str) -> DataFrame:
        df = self.table.project(df)
        with drafts.replacing(self.store.spark, path) as staging_path:
            self.table.writer(
                df.sortWithinPartitions(*self.table.order) if self.table.order else df
            ).save(staging_path)
        return self.table.reader(self.store.spark).load(path)

    def _parts(self, through: int | None) -> list[str]:
        compacted_id = self._latest(_COMPACTED_PREFIX, through)
        delta_ids = [
            n for n in self._numbers(_DELTA_PREFIX, through) if n > compacted_id
        ]
        delta_paths = [
            self._path(_DELTA_PREFIX, n)
            for n in delta_ids
            if self._is_complete(_DELTA_PREFIX, n)
        ]
        return (
            delta_paths
            if compacted_id < 0
            else [self._path(_COMPACTED_PREFIX, compacted_id), *delta_paths]
        )

    def _latest(self, prefix: str, through: int | None) -> int:
        newest_first = reversed(self._numbers(prefix, through))
        return next(
            (
                batch_id
                for batch_id in newest_first
                if self._is_complete(prefix, batch_id)
            ),
            -1,
        )

    def _numbers(self, prefix: str, through: int | None) -> list[int]:
        names = files.children(self.store.spark, self.folder)
        batch_ids = sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
        return [
            batch_id for batch_id in batch_ids if through is None or batch_id <= through
        ]

    def _is_complete(self, prefix: str, batch_id: int) -> bool:
        return files.exists(
            self.store.spark, f"{self._path(prefix, batch_id)}/{files.SUCCESS_MARKER}"
        )

    def _path(self, prefix: str, batch_id: int) -> str:
        return f"{self.folder}/{prefix}{batch_id:08d}"
