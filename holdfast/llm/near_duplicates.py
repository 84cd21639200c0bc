"""Near-duplicate document detection using SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Exact duplicates are collapsed before the search, and only
fingerprints and ids are shuffled to find the groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import limit_arrow_batch_size
from holdfast.llm.components import connected_components
from holdfast.llm.expressions import document_key
from holdfast.llm.hamming import BITS, find_hamming_edges
from holdfast.operators.joins import skew_aware_join
from holdfast.runtime import materialize

_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match when the Hamming distance of their fingerprints is at most ``max_distance``.

    ``segments`` and ``max_bucket`` tune search performance and do not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segments: int = 2
    max_bucket: int = 64


def fingerprint(text: Column, rule: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the 64-bit SimHash: each bit is set if it is set in over half of the word shingles' XXH64 hashes.

    A-Z are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle is counted. A text
    shorter than the shingle size forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(content.as_py() or b"", rule) for content in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. ``component_id`` is
    null only if every id in the component is null. Long texts are not truncated. Empty input returns no rows.
    Other columns are ignored.
    """
    grouped = _with_component_roots(docs, rule)
    return grouped.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each group, preserving all columns regardless of their names.

    If several rows share that id and text, only one is kept. Null and empty texts form one group.
    """
    flagged = _with_component_roots(docs, rule).select(
        "identity", (F.col("identity") == F.col("leader")).alias("leads")
    )
    key_counts = flagged.groupBy("identity", "leads").agg(F.count("*").alias("rows"))
    duplicate_keys = materialize(
        key_counts.filter(~F.col("leads") | (F.col("rows") > 1))
    )

    packed = docs.select(document_key().alias("identity"), F.struct("*").alias("row"))
    joined = skew_aware_join(
        packed,
        duplicate_keys.drop("rows"),
        "identity",
        "left",
        row_counts=duplicate_keys,
    )
    deduplicated = joined.filter(F.isnull("leads")).select("row")
    if duplicate_keys.filter("leads").count():
        representatives = (
            joined.filter("leads").groupBy("identity").agg(F.first("row").alias("row"))
        )
        deduplicated = deduplicated.unionByName(representatives.select("row"))
    return deduplicated.select("row.*")


def _with_component_roots(docs: DataFrame, rule: SimHashConfig) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``leader``, the smallest identity in its component."""
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            document_key().alias("identity"),
            fingerprint(F.col("text"), rule).alias("fingerprint"),
        )
    )
    fingerprint_counts = materialize(
        fingerprints.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    )
    edges = find_hamming_edges(
        fingerprint_counts, rule.max_distance, rule.segments, rule.max_bucket
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = skew_aware_join(
        fingerprints, roots, "fingerprint", "left", row_counts=fingerprint_counts
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))

    groups = with_roots.groupBy("root").agg(
        F.min("identity").alias("leader"), F.count("*").alias("rows")
    )
    groups = materialize(groups.filter(F.col("rows") > 1))
    joined = skew_aware_join(
        with_roots, groups.drop("rows"), "root", "left", row_counts=groups
    )
    return joined.select(
        "identity", "fingerprint", F.coalesce("leader", "identity").alias("leader")
    )


def _simhash(content: bytes, rule: SimHashConfig) -> int:
    words = content.lower().split()
    shingle_size = min(rule.shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(rule.seed)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )
