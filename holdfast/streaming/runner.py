"""Helpers for running streaming queries and replaying historical tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import zip_longest
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.sources import files
from holdfast.sources.deliveries import Feed, split_into_deliveries
from holdfast.sources.raw import STREAM_SCHEMAS
from holdfast.sources.store import Store


class StreamJob(Protocol):
    """A job whose streaming queries keep a result up to date in a store."""

    store: Store

    def writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers, ready to be given a trigger and started."""

    def read(self) -> DataFrame:
        """Return the current result."""


def get_checkpoint_dir(store: Store, query_name: str) -> str:
    """Return the checkpoint directory for a query's offsets and state. A restarted query resumes from it."""
    return f"{store.root}/stream_progress/{query_name}"


def foreach_batch(
    stream: DataFrame,
    store: Store,
    query_name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``process_batch``. An interrupted batch is passed again."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", get_checkpoint_dir(store, query_name))


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir``, using the raw table's declared schema."""
    return (
        spark.readStream.schema(STREAM_SCHEMAS[table_name])
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


def process_available(writers: Sequence[DataStreamWriter]) -> None:
    """Start the queries, wait for them to process all available data, and stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(job: StreamJob, *feeds: Feed, deliveries: int = 3) -> DataFrame:
    """Replay raw tables through a job and return its up-to-date result.

    Rows not yet ingested into the store are split into deliveries, in arrival order. The job is started and stopped
    once per delivery, as it is under a scheduler. An interrupted replay is safe to rerun.
    Tables that have their own landing directory are not copied.
    """
    spark = job.store.spark
    staging_root = f"{job.store.root}/staging"
    landing_root = f"{job.store.root}/landing"
    landing_dirs = {
        feed.name: feed.landing or f"{landing_root}/{feed.name}" for feed in feeds
    }
    pending_deliveries = []
    for feed in feeds:
        if not feed.landing:
            pending_deliveries.append(
                split_into_deliveries(
                    feed,
                    f"{staging_root}/{feed.name}",
                    deliveries,
                    moved_to=landing_dirs[feed.name],
                )
            )
            files.touch(
                spark, f"{landing_dirs[feed.name]}/_OPEN"
            )  # a stream cannot start on a missing directory

    for delivery_paths in list(zip_longest(*pending_deliveries)) or [()]:
        for path in filter(None, delivery_paths):
            files.move(spark, path, landing_root + path.removeprefix(staging_root))
        process_available(
            job.writers(
                *(
                    read_landing_stream(spark, landing_dir, name)
                    for name, landing_dir in landing_dirs.items()
                )
            )
        )
    return job.read()
