"""Deterministic, exactly stratified splits that depend only on the members, labels and seed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import multiply_as_decimal
from holdfast.operators.joins import skew_aware_join
from holdfast.operators.ordering import with_group_rank
from holdfast.runtime import materialize

TRAIN = "train"
HOLDOUT = "holdout"


def lot(seed: int, salt: str, *extra_cols: Column | str) -> Column:
    """Hash the member id to a seeded pseudo-random number. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *extra_cols, "member_id")


def _rank_randomly_within_class(
    df: DataFrame, label_col: str, random_key: Column
) -> DataFrame:
    return with_group_rank(
        df.withColumn("_lot", random_key), [label_col], ["_lot", "member_id"]
    )


def with_split(
    df: DataFrame, label_col: str, holdout_share: float, seed: int
) -> DataFrame:
    """Add ``split``, holding out ``holdout_share`` of each class, rounded up, but leaving at least one training row."""
    class_size = F.col("group_size")
    is_holdout = F.col("place") < F.least(
        F.ceil(multiply_as_decimal(class_size, holdout_share)), class_size - 1
    )
    ranked_df = _rank_randomly_within_class(df, label_col, lot(seed, "split"))
    return ranked_df.select(
        *df.columns, F.when(is_holdout, HOLDOUT).otherwise(TRAIN).alias("split")
    )


def with_group_split(
    df: DataFrame, group_col: str, holdout_share: float, seed: int
) -> DataFrame:
    """Add ``split``, holding out ``holdout_share`` of the groups, rounded down. No group spans both splits."""
    groups_df = df.groupBy(group_col).agg(F.count("*").alias("rows"))
    hashed_df = groups_df.withColumns(
        {"_all": F.lit(0), "_lot": F.xxhash64(F.lit(f"groups:{seed}"), group_col)}
    )
    is_holdout = F.col("place") < F.floor(
        multiply_as_decimal(F.col("group_size"), holdout_share)
    )
    split = F.when(is_holdout, HOLDOUT).otherwise(TRAIN).alias("split")
    splits_df = materialize(
        with_group_rank(hashed_df, ["_all"], ["_lot", group_col]).select(
            group_col, "rows", split
        )
    )
    return skew_aware_join(df, splits_df.drop("rows"), group_col, row_counts=splits_df)


def with_fold(df: DataFrame, label_col: str, num_folds: int, seed: int) -> DataFrame:
    """Add a zero-based, stratified ``fold``. Each class's row count differs by at most one between folds."""
    ranked_df = _rank_randomly_within_class(df, label_col, lot(seed, "fold"))
    return ranked_df.select(*df.columns, (F.col("place") % num_folds).alias("fold"))


def part(df: DataFrame, split: str) -> DataFrame:
    """Filter the output of ``with_split`` to the given split."""
    return df.filter(F.col("split") == split)
