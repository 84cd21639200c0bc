"""Monthly retention by join-month cohort.

The input has one row per member, with ``member_since`` and an ``active_months`` array. Row counts therefore
equal distinct member counts, and the shuffle size is bounded by the number of cohort-month pairs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import month_label, month_number


def cohort_members(members_df: DataFrame) -> DataFrame:
    """Keep members with a join date, including staff and non-attenders, and add the join month number as ``cohort``."""
    return members_df.filter(F.col("member_since").isNotNull()).withColumn(
        "cohort", month_number(F.col("member_since"))
    )


def explode_active_months(profiles_df: DataFrame) -> DataFrame:
    """Return one row per member and active ``month``, plus a null-month row per member for counting cohort size."""
    months = F.concat(
        F.array(F.lit(None).cast("int")), F.coalesce("active_months", F.array())
    )
    return cohort_members(profiles_df).withColumn("month", F.explode(months))


def with_cohort_size(cells_df: DataFrame) -> DataFrame:
    """Add ``total_members`` from each cohort's null-month row, then drop those rows."""
    cohort_size = F.max(F.when(F.col("month").isNull(), F.col("members"))).over(
        Window.partitionBy("cohort")
    )
    return cells_df.withColumn("total_members", cohort_size).filter(
        F.col("month").isNotNull()
    )


def format_cohort_cells(cells_df: DataFrame) -> DataFrame:
    """Convert cells with ``cohort``, ``month``, ``members`` and ``total_members`` to the cohort matrix output schema."""
    return cells_df.select(
        month_label(F.col("cohort")).alias("cohort_month"),
        month_label(F.col("month")).alias("attendance_month"),
        F.col("members").alias("retained_members"),
        "total_members",
        F.try_divide("members", "total_members").alias("retention_rate"),
        (F.col("month") - F.col("cohort")).cast("long").alias("months_since_join"),
    )


def cohort_matrix(profiles_df: DataFrame) -> DataFrame:
    """Return the share of each cohort that attended in each month. Cells with no attendance are omitted."""
    cells_df = (
        explode_active_months(profiles_df)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("members"))
    )
    return format_cohort_cells(with_cohort_size(cells_df))


def retention_curves(
    profiles_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Pool all cohorts into one retention curve per plan class, using the months from ``start_date`` to ``end_date``."""
    month = F.col("month")
    member_count = F.col("members")
    observed_months = F.sequence(
        month_number(start_date), month_number(end_date), F.lit(1)
    )
    return (
        explode_active_months(profiles_df)
        .groupBy("plan_norm", "cohort", "month")
        .agg(F.count("*").alias("members"))
        .withColumn(
            "observed",
            F.explode(
                F.when(month.isNull(), observed_months).otherwise(F.array(month))
            ),
        )
        .filter(
            F.col("observed").between(
                F.greatest("cohort", month_number(start_date)), month_number(end_date)
            )
        )
        .groupBy(
            "plan_norm",
            (F.col("observed") - F.col("cohort"))
            .cast("long")
            .alias("months_since_join"),
        )
        .agg(
            F.sum(F.when(month.isNull(), member_count)).alias("observed_members"),
            F.sum(F.when(month.isNull(), 0).otherwise(member_count)).alias(
                "retained_members"
            ),
        )
        .withColumn(
            "retention_rate", F.try_divide("retained_members", "observed_members")
        )
    )
