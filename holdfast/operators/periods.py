"""Collect the days, weeks or months in which each member was active.

Periods are encoded as bitmaps of 64-bit words. This keeps the pass over the log a fixed-width hash aggregation,
whereas ``collect_set`` would sort it, and reduces even the most active account to a few words before the shuffle.
The size of a member's list is bounded by the number of calendar periods, not the number of check-ins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Measure(NamedTuple):
    """An aggregate that can be computed in stages by merging partial results."""

    name: str
    combine: Callable[[Column | str], Column]
    value: Column

    def total(self) -> Column:
        return self.combine(self.value).alias(self.name)

    def total_of_totals(self) -> Column:
        return self.combine(self.name).alias(self.name)


def decode_period_bitmaps(df: DataFrame, period: Column) -> DataFrame:
    """Add the bitmap word index (``word``) and bit mask (``bits``) for each row's period."""
    return df.withColumn("period", period).withColumns(
        {
            "word": F.shiftright("period", 6),
            "bits": F.expr("shiftleft(1L, period & 63)"),
        }
    )


def list_periods(bitmaps: DataFrame, measures: Sequence[Measure] = ()) -> DataFrame:
    """Decode bitmaps keyed by member and ``word`` into one row per member with an ascending ``periods`` array."""

    def decode_word(word: Column) -> Column:
        set_bits = F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda offset: F.getbit(word["bits"], offset) == 1,
        )
        return F.transform(set_bits, lambda offset: word["word"] * 64 + offset)

    sorted_words = F.sort_array(
        F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "bits")))
    )
    periods = F.flatten(F.transform(sorted_words, decode_word)).alias("periods")
    return bitmaps.groupBy("member_id").agg(
        periods, *(measure.total_of_totals() for measure in measures)
    )


def collect_active_periods(
    checkins: DataFrame, period: Column, measures: Sequence[Measure] = ()
) -> DataFrame:
    """Return each member's sorted, distinct, non-null ``period`` values as ``periods``, along with any ``measures``."""
    bitmaps = (
        decode_period_bitmaps(checkins, period)
        .groupBy("member_id", "word")
        .agg(F.bit_or("bits").alias("bits"), *(measure.total() for measure in measures))
    )
    return list_periods(bitmaps, measures)


def with_adjacent_periods(periods: Column) -> Column:
    """Map each array element to a struct of ``period``, ``previous`` and ``next``; missing neighbours are null."""
    return F.transform(
        periods,
        lambda period, index: F.struct(
            period.alias("period"),
            F.get(periods, index - 1).alias("previous"),
            F.get(periods, index + 1).alias("next"),
        ),
    )
