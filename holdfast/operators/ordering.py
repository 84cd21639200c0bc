"""Exact running totals, ranks and lagged values within groups of any size.

A window function processes each group in a single task. These operators first range-partition the rows into
ordered partitions of roughly equal size, so a large group spans many partitions. Windows then run within each
partition, and one summary row per group and partition supplies the offset from preceding partitions. Group keys
must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import broadcast_if_small
from holdfast.runtime import materialize

_PARTITION_ID_COLUMN = "_block"


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled. Materialize so that every downstream read sees the same partitions.
    return materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            _PARTITION_ID_COLUMN, F.spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<col>``, including the current row, and the group's ``total_<col>`` for each of ``sum_cols``.

    ``order_by`` must be unique within each group.
    """
    partitioned = _range_partition(df, by, order_by)
    group_window = Window.partitionBy(*by).orderBy(_PARTITION_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*by, _PARTITION_ID_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *by,
            _PARTITION_ID_COLUMN,
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in sum_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    )
    local_window = (
        Window.partitionBy(*by, _PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {f"running_{name}": F.sum(name).over(local_window) for name in sum_cols}
        )
        .join(offsets, [*by, _PARTITION_ID_COLUMN])
        .withColumns(
            {
                f"running_{name}": F.col(f"running_{name}") + F.col(f"_before_{name}")
                for name in sum_cols
            }
        )
        .drop(_PARTITION_ID_COLUMN, *(f"_before_{name}" for name in sum_cols))
    )


def with_group_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based rank in its group (``place``) and the ``group_size``. The rows are shuffled once."""
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    id_cols = {
        _PARTITION_ID_COLUMN: F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_df.withColumns(id_cols))
    group_window = Window.partitionBy(*by)
    size = F.col("group_size")
    preceding_count = (
        F.sum(size).over(group_window.orderBy(_PARTITION_ID_COLUMN)) - size
    )
    offsets = (
        partitioned.groupBy(*by, _PARTITION_ID_COLUMN)
        .agg(F.count("*").alias("group_size"), F.min("place").alias("place"))
        .select(
            *by,
            _PARTITION_ID_COLUMN,
            (preceding_count - F.col("place")).alias("_shift"),
            F.sum(size).over(group_window).alias("group_size"),
        )
    )
    joined = partitioned.join(
        broadcast_if_small(materialize(offsets)), [*by, _PARTITION_ID_COLUMN]
    )
    return joined.withColumn("place", F.col("place") + F.col("_shift")).drop(
        _PARTITION_ID_COLUMN, "_shift"
    )


def pair_consecutive_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per pair of consecutive rows in a group, with their values as ``earlier`` and ``later``."""
    partitioned = _range_partition(
        df.select(*by, *order_by, F.col(value_col).alias("later")), by, order_by
    )
    local_pairs = partitioned.withColumn(
        "earlier",
        F.lag("later").over(
            Window.partitionBy(*by, _PARTITION_ID_COLUMN).orderBy(*order_by)
        ),
    )

    # Only a partition's first row needs a cross-partition lag: its predecessor is the previous partition's last row.
    row_struct = F.struct(F.struct(*by).alias("group"), *order_by, "later")
    boundaries = partitioned.groupBy(_PARTITION_ID_COLUMN).agg(
        F.min(row_struct).alias("first"), F.max(row_struct).alias("last")
    )
    group_window = Window.partitionBy("row.group").orderBy(
        _PARTITION_ID_COLUMN, "is_last"
    )
    boundary_pairs = (
        boundaries.select(
            _PARTITION_ID_COLUMN,
            F.posexplode(F.array("first", "last")).alias("is_last", "row"),
        )
        .select(
            "is_last",
            "row.group.*",
            "row.later",
            F.lag("row.later").over(group_window).alias("earlier"),
        )
        .filter("is_last = 0")
    )
    output_cols = [*by, "earlier", "later"]
    return (
        local_pairs.select(*output_cols)
        .unionByName(boundary_pairs.select(*output_cols))
        .filter(F.col("earlier").isNotNull())
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their one-based ``position``.

    For small ``n``, Spark's window group limit applies in every task before the shuffle, so no task receives an
    entire large group. Above the optimizer's threshold, this falls back to ``with_group_rank``.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_ranked = with_group_rank(df, by, order_by).filter(F.col("place") < n)
        return top_ranked.select(*df.columns, (F.col("place") + 1).alias("position"))
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    top_rows = df.withColumn("position", position).filter(F.col("position") <= n)
    return top_rows.withColumn("position", F.col("position").cast("long"))
