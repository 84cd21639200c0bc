"""Join helpers that choose a strategy from the size of the smaller side and handle skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_LANE = 1_000_000
MAX_HOT_KEYS = 100_000


def _is_broadcastable(rows: DataFrame) -> bool:
    return (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized ``df`` if it is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def build_key_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters a large table before it is joined to a batch with the materialized ``keys``.

    If ``keys`` is small enough, a broadcast semi join drops unmatched rows before any shuffle. Otherwise it is a no-op.
    """
    if _is_broadcastable(keys):
        return lambda rows: rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return lambda rows: rows


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Join (``inner`` or ``left``) ``rows`` to a lookup table with one or a few rows per ``key``.

    ``lookup`` is scanned to estimate its size, so pass a materialized table. A small table is broadcast. Otherwise
    each hot key is salted into as many buckets as it needs, and only hot keys' lookup rows are replicated across
    buckets. Pass precomputed ``row_counts`` (``key``, ``rows``) to save a scan.
    """
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), key, how)

    if row_counts is None:
        row_counts = materialize(rows.groupBy(key).agg(F.count("*").alias("rows")))
    # Bucket size scales with the table, so at most MAX_HOT_KEYS keys need salting, which bounds this broadcast.
    rows_per_bucket = max(
        ROWS_PER_LANE, (row_counts.agg(F.sum("rows")).first()[0] or 0) / MAX_HOT_KEYS
    )
    required_buckets = F.ceil(F.col("rows") / rows_per_bucket).alias("_lanes")
    hot_keys = F.broadcast(
        row_counts.select(key, required_buckets).filter("_lanes > 1")
    )

    num_buckets = F.coalesce("_lanes", F.lit(1))
    # Include the source partition ID in the hash so exact duplicates are also spread across buckets.
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(F.xxhash64(*hashable_cols, F.spark_partition_id()), num_buckets)
    salted = rows.join(hot_keys, key, "left").withColumn("_lane", salt)
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [key, "_lane"], how)
        .drop("_lane")
    )
