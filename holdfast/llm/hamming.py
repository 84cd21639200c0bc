"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) for exact Hamming search over 64-bit fingerprints.

When two fingerprints within a given radius are split into segments, at least one segment must be within a much smaller
radius. It is therefore enough to probe a small Hamming ball per segment and verify each candidate's full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, starmap

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.expressions import constant
from holdfast.operators.joins import skew_aware_join
from holdfast.runtime import materialize

BITS = 64
PAIRS_AT_ONCE = 2**18


def hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for flips in range(radius + 1)
        for bits in combinations(range(width), flips)
    ]


def segment_radii(radius: int, segments: int) -> list[int]:
    """Return the search radius per segment (-1 to skip it). Exceeding all of them requires ``radius + 1`` bit flips."""
    return [(radius - segment) // segments for segment in range(segments)]


class HammingIndex:
    """Task-local, in-memory fingerprint index with one lookup table for each of the four 16-bit blocks.

    Hamming balls are expanded at build time, so a query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for values, block_radius in zip(
            self._blocks(fingerprints), segment_radii(radius, 4), strict=True
        ):
            masks = np.array(hamming_ball_masks(16, block_radius), np.uint16)
            keys = (values[:, None] ^ masks).ravel()
            entries = np.repeat(np.arange(len(values), dtype=np.int32), len(masks))[
                np.argsort(keys, kind="stable")
            ]
            counts = np.bincount(keys, minlength=1 << 16)
            self._tables.append(
                (counts > 0, np.append(0, np.cumsum(counts)).astype(np.int32), entries)
            )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, 4).T

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, entry indices, distances) within the radius, once per matching block."""
        for values, table in zip(self._blocks(queries), self._tables, strict=True):
            for query_indices, entry_indices in self._fetch(
                values.astype(np.intp), *table
            ):
                distances = np.bitwise_count(
                    queries.take(query_indices) ^ self._fingerprints.take(entry_indices)
                )
                matches = np.flatnonzero(distances <= self._radius)
                if len(matches):
                    yield query_indices[matches], entry_indices[matches], distances[
                        matches
                    ]

    @staticmethod
    def _fetch(
        values: np.ndarray,
        occupied: np.ndarray,
        offsets: np.ndarray,
        entries: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each query index with its bucket's entries, in batches of at most ``PAIRS_AT_ONCE`` plus one bucket."""
        hits = np.flatnonzero(occupied.take(values))
        keys = values.take(hits)
        ends = offsets[1:].take(keys)
        counts = ends - offsets.take(keys)
        batch_starts = np.cumsum(counts).searchsorted(
            np.arange(0, counts.sum(), PAIRS_AT_ONCE), "right"
        )
        for batch in starmap(slice, pairwise([*batch_starts, len(hits)])):
            query_indices = np.repeat(hits[batch], counts[batch])
            shifts = np.repeat(ends[batch] - np.cumsum(counts[batch]), counts[batch])
            yield query_indices, entries.take(shifts + np.arange(len(query_indices)))


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, segments: int = 2, max_bucket: int = 64
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``radius``.

    Expects distinct ``fingerprint`` values. Each is indexed by its segments and probes the Hamming balls around them.
    A probe is compared with at most ``max_bucket`` entries. Fingerprints that probe a larger bucket are connected by
    ``_find_edges_by_midpoint``, which is also exact, so cost is linear in the size of a near-duplicate cluster.
    """
    entries = _segment_keys(fingerprints, [0] * segments)
    probes = _segment_keys(fingerprints, segment_radii(radius, segments))
    bucket_sizes = entries.groupBy("key").agg(F.count("*").alias("crowd"))
    hot_buckets = materialize(bucket_sizes.filter(F.col("crowd") > max_bucket))
    entries, probes = (
        skew_aware_join(keys, hot_buckets, "key", "left") for keys in (entries, probes)
    )

    is_small_bucket = F.isnull("crowd")
    lookup = entries.filter(is_small_bucket).select("key", F.col("node").alias("other"))
    candidates = (
        probes.filter(is_small_bucket).join(lookup, "key").select("node", "other")
    )
    hot_bucket_edges = _find_edges_by_midpoint(
        probes.filter(~is_small_bucket).select("node").distinct(), radius
    )
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
    return candidates.unionByName(hot_bucket_edges).filter(distance.between(1, radius))


def _to_signed_int64(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _segment_keys(fingerprints: DataFrame, radii: list[int]) -> DataFrame:
    """Return each fingerprint as ``node``, with a join ``key`` for every segment value within that segment's radius.

    When two values differ, only the larger probes for the smaller. This halves the probes without missing any pair.
    """
    bounds = pairwise(BITS * segment // len(radii) for segment in range(len(radii) + 1))
    variants = [
        {
            "segment": _to_signed_int64((1 << high) - (1 << low)),
            "flips": _to_signed_int64(mask << low),
        }
        for (low, high), radius in zip(bounds, radii, strict=True)
        for mask in hamming_ball_masks(high - low, radius)
    ]
    exploded = fingerprints.select(
        "fingerprint",
        F.inline(constant(variants, "struct<segment: long, flips: long>")),
    )
    segment_value = F.col("fingerprint").bitwiseAND(F.col("segment"))
    probe_value = segment_value.bitwiseXOR(F.col("flips"))
    key = F.xxhash64("segment", probe_value)
    return exploded.filter(probe_value <= segment_value).select(
        key.alias("key"), F.col("fingerprint").alias("node")
    )


def _find_edges_by_midpoint(nodes: DataFrame, radius: int) -> DataFrame:
    """Connect fingerprints within ``radius`` without pairwise comparisons.

    Two fingerprints are within the radius if and only if they share a midpoint. All fingerprints within half the radius
    of a midpoint are within the radius of each other, so an edge to the smallest is enough to preserve connectivity.
    """

    def explode_midpoints(max_flips: int) -> DataFrame:
        flips = F.explode(
            constant(
                [
                    _to_signed_int64(mask)
                    for mask in hamming_ball_masks(BITS, max_flips)
                ],
                "long",
            )
        )
        exploded = nodes.select("node", flips.alias("flips"))
        return exploded.select(
            "node", F.col("node").bitwiseXOR(F.col("flips")).alias("midpoint")
        )

    representatives = (
        explode_midpoints(radius // 2)
        .groupBy("midpoint")
        .agg(F.min("node").alias("other"))
    )
    return (
        explode_midpoints(radius - radius // 2)
        .join(representatives, "midpoint")
        .select("node", "other")
    )
