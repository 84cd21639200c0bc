"""Resampling sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, those with the least relative entropy from one
copy per document are ``min(max_copies, exp(tilt * size))``, with one tilt parameter per source. Long documents
deviate most from one copy, because they shift the most words for the smallest rate change. The tilts minimise the
convex dual and are found by Newton's method. The rates are then rounded to integer copy counts.

Documents with the same source and size are interchangeable, so the solver runs on counts per (source, size) cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from holdfast.llm.expressions import constant, word_count
from holdfast.operators.joins import skew_aware_join
from holdfast.operators.ordering import with_group_rank
from holdfast.runtime import materialize

Weights = DataFrame | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is a multiple of the corpus word count; ``max_copies`` caps the copies per document."""

    budget: float = 1.5
    max_copies: int = 2
    seed: int = 42
    tolerance: float = 1e-6
    max_steps: int = 60


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for each row.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources default to 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last. The budget is allocated by weight, and any
    shortfall caused by ``max_copies`` is redistributed to the other sources. ``copies`` is the rate rounded up or down,
    and is independent of row order and partitioning.

    Null is treated as its own source. Null and empty texts have size 0 and get one copy, unless their source's target
    is 0. Long texts are not truncated. Duplicate rows are all counted, and rows with the same id (including null),
    source and size get the same number of copies. Empty input returns no rows. Other columns are ignored.
    """
    keyed_docs = materialize(docs.select("doc_id", *_sampling_columns(config)))
    planned = _with_copies(
        keyed_docs, _compute_cell_sampling_rates(keyed_docs, weights, config)
    )
    return planned.select(
        "doc_id", "cell.source", "cell.size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving all columns regardless of their names."""
    cells = _compute_cell_sampling_rates(
        materialize(docs.select(*_sampling_columns(config))), weights, config
    )
    packed = docs.select(F.struct("*").alias("row"), *_sampling_columns(config))
    planned = _with_copies(packed, cells.drop("source_size", "target"))
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return the ``cell`` key and ``ticket``, a seeded hash that orders documents within a cell."""
    cell = F.struct("source", word_count(F.col("text")).alias("size"))
    return [
        cell.alias("cell"),
        F.xxhash64(F.lit(config.seed), "doc_id").alias("ticket"),
    ]


def _with_copies(keyed_docs: DataFrame, cells: DataFrame) -> DataFrame:
    should_round_up = F.coalesce(F.col("ticket") <= F.col("last_ticket"), F.lit(False))
    joined = skew_aware_join(
        keyed_docs, cells.drop("rows"), "cell", "left", row_counts=cells
    )
    return joined.withColumn("copies", F.floor("rate") + should_round_up.cast("long"))


def _compute_cell_sampling_rates(
    keyed_docs: DataFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    """Compute each cell's ``rate`` and round-up cutoff ``last_ticket``. ``key`` is a null-safe source join key."""
    cell_counts = keyed_docs.groupBy("cell").agg(F.count("*").alias("rows"))
    cells = materialize(
        cell_counts.select(F.struct("cell.source").alias("key"), "cell.size", "rows")
    )
    sources = cells.groupBy("key").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.min(F.nullif("size", F.lit(0))).alias("shortest"),
    )
    tilts = _solve_dual(
        cells, _with_targets(_with_weights(sources, weights), config), config
    )

    rates = skew_aware_join(cells, tilts, "key").select(
        *cells.columns, "source_size", "target", _sampling_rate(config).alias("rate")
    )
    schema = StructType([*rates.schema, StructField("rounded_up", LongType())])
    rounded = rates.groupBy("key").applyInArrow(_round_source_counts, schema)
    rounded = materialize(
        rounded.withColumn("cell", F.struct("key.source", "size")).drop("key", "size")
    )

    quotas = rounded.filter(F.col("rounded_up") > 0).select("cell", "rounded_up")
    candidates = skew_aware_join(
        keyed_docs.select("cell", "ticket"), quotas, "cell", row_counts=rounded
    )
    ranked = with_group_rank(candidates, ["cell"], ["ticket"])
    cutoffs = ranked.filter(F.col("place") == F.col("rounded_up") - 1).select(
        "cell", F.col("ticket").alias("last_ticket")
    )
    return materialize(rounded.drop("rounded_up").join(cutoffs, "cell", "left"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        lookup = weights.groupBy(F.struct("source").alias("key")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return materialize(sources.join(lookup, "key", "left").fillna({"weight": 0.0}))
    ranked = with_group_rank(
        sources.withColumn("all", F.lit(0)),
        ["all"],
        [F.col("key.source").asc_nulls_last()],
    )
    weight = constant(weights, "double")[(F.col("place") % len(weights)).cast("int")]
    return materialize(ranked.select(*sources.columns, weight.alias("weight")))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources fill the budget."""
    capacity = F.col("source_size") * float(config.max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        remaining = config.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level, min_weight = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight))), F.min(weight)
        ).first()
        if (min_weight or 0) < 0:
            raise ValueError("A source cannot have a negative weight.")
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(capacity, weight * level))
        level = next_level


def _sampling_rate(config: MixConfig) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(config.max_copies))
    )
    return F.when(F.col("target") > 0, capped_rate).otherwise(0.0)


def _solve_dual(cells: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    """Solve for each source's ``tilt``. Each Newton step updates all sources in one aggregation over the cells.

    The dual's gradient is the expected word count minus the target. Each document has one source, so the Hessian is
    diagonal. ``low`` and ``high`` bracket the solution, and a step outside the bracket falls back to bisection.
    """
    tilt, low, high, target = map(F.col, ("tilt", "low", "high", "target"))
    # Above this tilt, even the shortest document is capped at max_copies.
    max_tilt = (math.log(config.max_copies) + 1) / F.coalesce("shortest", F.lit(1))
    state = sources.select(
        "key",
        "source_size",
        "target",
        F.when(target >= F.col("source_size") * config.max_copies, max_tilt)
        .otherwise(0.0)
        .alias("tilt"),
        F.lit(-math.inf).alias("low"),
        max_tilt.alias("high"),
    )
    words = F.col("rows") * F.col("size") * _sampling_rate(config)
    curvature = F.when(
        _sampling_rate(config) < config.max_copies, words * F.col("size")
    ).when(tilt <= 0, words * F.col("size"))
    gradient = F.col("expected") - target
    converged = F.abs(gradient) <= config.tolerance * target
    newton = tilt - F.try_divide(gradient, F.col("hessian"))
    next_tilt = (
        F.when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    bounds = {
        "low": F.when(gradient < 0, tilt).otherwise(low),
        "high": F.when(gradient > 0, tilt).otherwise(high),
    }

    for _ in range(config.max_steps):
        grouped = skew_aware_join(cells, state, "key").groupBy(*state.columns)
        sums = grouped.agg(
            F.sum(words).alias("expected"), F.sum(curvature).alias("hessian")
        )
        updated = materialize(
            sums.withColumns(bounds).withColumns(
                {"tilt": next_tilt, "solved": converged}
            )
        )
        state = updated.select(*state.columns)
        if not updated.filter(~F.col("solved")).count():
            break
    # The low-order bits of floating-point sums depend on partitioning. Casting to single precision discards them.
    return state.select(
        "key", "source_size", "target", tilt.cast("float").cast("double").alias("tilt")
    )


def _round_source_counts(cells: pa.Table) -> pa.Table:
    """Add ``rounded_up``, the number of documents to round up in each cell of one source.

    Cells are processed by descending document size. Each compensates for the accumulated rounding error, leaving only
    a residual that later cells can absorb, so the final error is on the order of one short document. The number of
    cells in a source is bounded by the word count of its longest document.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes = cells["size"].to_numpy()
    row_counts = cells["rows"].to_numpy()
    fractions = cells["rate"].to_numpy() % 1
    capacity = sizes * row_counts * (fractions > 0)
    expected = sizes * row_counts * fractions
    remaining = expected.sum()
    capacity_after = capacity.sum() - capacity.cumsum()
    expected_after = remaining - expected.cumsum()

    rounded_up = np.zeros(len(cells), np.int64)
    for cell in np.flatnonzero(capacity):
        ideal = (remaining - expected_after[cell]) / sizes[cell]
        candidates = np.clip(
            [round(ideal), math.floor(ideal), math.ceil(ideal)], 0, row_counts[cell]
        )
        residuals = remaining - candidates * sizes[cell]
        best = np.abs(residuals - residuals.clip(0, capacity_after[cell])).argmin()
        rounded_up[cell], remaining = candidates[best], residuals[best]
    return cells.append_column("rounded_up", pa.array(rounded_up))
