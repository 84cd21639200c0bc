"""Benchmark decontamination: detect benchmark items in training documents.

A document window matches an item based on the exact weighted Jaccard similarity of their shingles. A window can only
reach the threshold if it contains one of the item's highest-weight shingles, called anchors (prefix filtering). Each
document shingle is therefore looked up in an anchor index, and an item-sized window slides over each hit one word at
a time. This finds the same matches as a brute-force comparison of all windows and items, which a SimHash radius search
cannot guarantee. Words are runs of letters and digits, and matching ignores case, punctuation and line breaks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from holdfast.llm.batches import limit_arrow_batch_size
from holdfast.llm.characters import TokenizedTexts, chunk_texts
from holdfast.llm.expressions import document_key
from holdfast.llm.hamming import BITS, HammingIndex
from holdfast.llm.windows import ShingleHasher, window_fingerprints
from holdfast.operators.joins import skew_aware_join
from holdfast.operators.ordering import with_running_totals
from holdfast.runtime import materialize, new_scratch_path
from holdfast.sources import files

WORD_CATEGORIES = "LMN"
# Fixed-point scale for normalized shingle weights, which keeps their cumulative sums exact.
_WEIGHT_SCALE = 2**32
# Round similarities to this many digits so floating-point error does not drop a match exactly at the threshold.
_DIGITS = 12
_MATCH_SCHEMA = pa.schema(
    {
        "similarity": pa.float64(),
        "distance": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_PROFILE_SCHEMA = pa.schema(
    dict.fromkeys(("hashes", "shares", "anchors"), pa.list_(pa.int64()))
    | {"fingerprint": pa.int64()}
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    A window has the same word count as the item. A window truncated by the start or end of the text may be shorter by
    up to the fraction ``size_tolerance`` (see ``window_size``), and an even shorter text is compared in full.
    Similarity is always measured against the whole item. A task loads at most ``block_words`` benchmark words, plus
    one item, at a time. Larger benchmarks need one corpus scan per block, which does not affect the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    size_tolerance: float = 0.1
    block_words: int = 250_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    ``start`` and ``end`` (code points, end exclusive) locate the most similar window, with ties going to the earliest.
    ``distance`` is the Hamming distance between the SimHashes of the window and the item. Shingles have the IDF weight
    ``log(1 + items / items containing the shingle)``, which downweights wording common to many items.

    Null and empty texts never match. Items shorter than one shingle are skipped, as they could match by chance.
    Duplicate documents or items produce duplicate rows, and null ids are preserved. Texts are never truncated.
    The result is empty if either input is empty. Other columns are ignored.
    """
    return _find_matches(docs, benchmark, rule).select(
        "identity.doc_id", "item_id", *_MATCH_SCHEMA.names
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, match count ``n_items`` and maximum ``similarity``."""
    return _with_contamination_stats(docs, benchmark, rule).select(
        "identity.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, preserving all input columns regardless of their names."""
    return (
        _with_contamination_stats(docs, benchmark, rule)
        .where(F.isnull("n_items"))
        .select("row.*")
    )


def _with_contamination_stats(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig
) -> DataFrame:
    agg_exprs = F.count_distinct(F.struct("item_id")).alias("n_items"), F.max(
        "similarity"
    ).alias("similarity")
    stats = materialize(
        _find_matches(docs, benchmark, rule)
        .groupBy("identity")
        .agg(*agg_exprs, F.count("*").alias("rows"))
    )
    keyed_docs = docs.select(
        document_key().alias("identity"), F.struct("*").alias("row")
    )
    return skew_aware_join(
        keyed_docs, stats.drop("rows"), "identity", "left", row_counts=stats
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig
) -> DataFrame:
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(document_key().alias("identity"), "text")
    items, item_count = _prepare_benchmark_items(benchmark, rule)
    id_fields = [
        to_arrow_schema(texts.schema).field("identity"),
        to_arrow_schema(items.schema).field("item_id"),
    ]
    schema = pa.schema([*id_fields, *_MATCH_SCHEMA])

    scratch_dir = new_scratch_path(spark, "benchmark")
    item_schema = from_arrow_schema(
        pa.schema([*to_arrow_schema(items.schema), *_PROFILE_SCHEMA])
    )
    items.mapInArrow(
        partial(_with_profiles, item_count, rule), item_schema
    ).write.partitionBy("block").parquet(scratch_dir)

    matches = spark.createDataFrame(schema.empty_table())
    for (block,) in items.select("block").distinct().collect():
        search = partial(
            _search_batches,
            files.qualify_path(spark, f"{scratch_dir}/block={block}"),
            item_count,
            rule,
            schema,
        )
        matches = matches.unionByName(
            materialize(texts.mapInArrow(search, from_arrow_schema(schema)))
        )
    return matches


def _tokenize(text: Column) -> Column:
    @F.arrow_udf("array<string>")
    def split_words(texts: pa.Array) -> pa.Array:
        chunks = (
            TokenizedTexts.of(chunk, WORD_CATEGORIES) for chunk in chunk_texts(texts)
        )
        word_lists = [
            words.spelled(start, end)
            for words in chunks
            for start, end in pairwise(words.first_word)
        ]
        return pa.array(word_lists, pa.list_(pa.string()))

    return split_words(text)


def _prepare_benchmark_items(
    benchmark: DataFrame, rule: MatchConfig
) -> tuple[DataFrame, int]:
    """Return the usable items with their ``words``, ``block`` and ``shared`` shingles, plus the item count."""
    width = rule.shingle_words
    row_id = F.monotonically_increasing_id().alias("n")
    tokenized = benchmark.select(
        row_id, "item_id", _tokenize(F.col("text")).alias("words")
    )
    items = materialize(
        tokenized.withColumn("size", F.size("words")).where(F.col("size") >= width)
    )

    starts = F.sequence(F.lit(1), F.col("size") - width + 1)
    shingles = F.array_distinct(
        F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice("words", start, width))
        )
    )
    item_shingles = items.select("n", F.explode(shingles).alias("shingle"))
    shared_counts = materialize(
        item_shingles.groupBy("shingle")
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )
    shared = (
        skew_aware_join(
            item_shingles, shared_counts, "shingle", row_counts=shared_counts
        )
        .groupBy("n")
        .agg(F.collect_list(F.struct("shingle", "rows")).alias("shared"))
    )
    enriched = with_running_totals(
        items.withColumn("all", F.lit(0)), ["all"], ["n"], ["size"]
    ).join(shared, "n", "left")
    block = F.floor((F.col("running_size") - F.col("size")) / rule.block_words)
    return (
        materialize(
            enriched.select("item_id", "words", "shared", block.alias("block"))
        ),
        items.count(),
    )


def _search_batches(
    block_uri: str,
    item_count: int,
    rule: MatchConfig,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", block_uri))
    index = _ItemIndex(
        pq.read_table(
            path, filesystem=filesystem, partitioning=None, use_threads=False
        ),
        item_count,
        rule,
    )
    hasher = ShingleHasher(rule.shingle_words)
    for batch in batches:
        doc_keys, offset, rows = batch["identity"], 0, []
        for chunk in chunk_texts(batch["text"]):
            words = TokenizedTexts.of(chunk, WORD_CATEGORIES)
            matches = index.leaks(words, hasher(words))
            rows += [
                {"identity": doc_keys[offset + text_idx].as_py(), **match}
                for text_idx, match in matches
            ]
            offset += len(chunk)
        yield pa.RecordBatch.from_pylist(rows, schema)


def _with_profiles(
    item_count: int, rule: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        profiles = pa.RecordBatch.from_pylist(
            [_build_item_profile(item, item_count, rule) for item in batch.to_pylist()],
            _PROFILE_SCHEMA,
        )
        yield pa.record_batch(
            [*batch.columns, *profiles.columns],
            [*batch.schema.names, *_PROFILE_SCHEMA.names],
        )


def _build_item_profile(item: dict, item_count: int, rule: MatchConfig) -> dict:
    """Compute an item's distinct shingle ``hashes``, normalized weights (``shares``), ``anchors`` and ``fingerprint``.

    Weights are rounded up. The total weight of the non-anchor shingles is still below ``min_similarity``.
    """
    words = item["words"]
    doc_freqs = {entry["shingle"]: entry["rows"] for entry in item["shared"] or ()}
    hashes = ShingleHasher(rule.shingle_words)(
        TokenizedTexts.of([" ".join(words)], WORD_CATEGORIES)
    )
    weights = np.log1p(
        [item_count / doc_freqs.get(shingle, 1) for shingle in _shingles(words, rule)]
    )
    distinct, first_indices, counts = np.unique(
        hashes.view(np.int64), return_index=True, return_counts=True
    )
    shares = (
        np.ceil(_WEIGHT_SCALE * weights[first_indices] / weights.sum()).astype(np.int64)
        + 1
    )
    weight_order = np.argsort(shares, kind="stable")
    anchor_indices = weight_order[
        np.cumsum((shares * counts)[weight_order])
        >= rule.min_similarity * _WEIGHT_SCALE
    ]
    return {
        "hashes": distinct,
        "shares": shares,
        "anchors": distinct[anchor_indices],
        "fingerprint": _fingerprint(hashes),
    }


class _ItemIndex:
    """In-memory index of one block of benchmark items, keyed by anchor shingle."""

    def __init__(self, items: pa.Table, item_count: int, rule: MatchConfig):
        self.rule = rule
        self._item_count = item_count
        self._items = items
        self._holders = {
            entry["shingle"]: entry["rows"]
            for entry in pc.list_flatten(items["shared"]).to_pylist()
        }
        self._sizes = (
            pc.list_value_length(items["words"]).to_numpy() - rule.shingle_words + 1
        )
        self._owners = np.repeat(
            np.arange(len(items)), pc.list_value_length(items["anchors"]).to_numpy()
        )
        self._anchors = HammingIndex(
            pc.list_flatten(items["anchors"]).to_numpy().view(np.uint64), radius=0
        )
        self._unpacked = {}

    def _item(self, item_idx: int) -> dict:
        if item_idx not in self._unpacked:
            (item,) = self._items.slice(item_idx, 1).to_pylist()
            self._unpacked[item_idx] = item | {
                name: np.array(item[name], np.int64) for name in ("hashes", "shares")
            }
        return self._unpacked[item_idx]

    def leaks(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, dict]]:
        """Yield (text index, match details) for the best match of each item found in each text."""
        # Rank windows by (similarity, -start, -end) so that ties go to the earliest window.
        best_ranks = {}
        min_rank = (round(self.rule.min_similarity, _DIGITS), -math.inf)
        trailing_words = self.rule.shingle_words - 1
        for text_idx, item_idx, starts, ends in self._stretches(words, hashes):
            item = self._item(item_idx)
            for upper_bound, start, end in self._candidates(item, hashes, starts, ends):
                best_rank = best_ranks.get((text_idx, item_idx), min_rank)
                if (upper_bound, -start, -end) <= best_rank:
                    break
                rank = (
                    self._similarity(
                        item["words"], words.spelled(start, end + trailing_words)
                    ),
                    -start,
                    -end,
                )
                if rank > best_rank:
                    best_ranks[text_idx, item_idx] = rank
        for (text_idx, item_idx), (similarity, *negated_span) in best_ranks.items():
            item = self._item(item_idx)
            start = -negated_span[0]
            end = -negated_span[1]
            diff_bits = (
                item["fingerprint"] ^ _fingerprint(hashes[start:end])
            ) % 2**BITS
            char_start, char_end = (
                np.array([words.starts[start], words.ends[end + trailing_words - 1]])
                - words.offsets[text_idx]
            )
            details = {
                "similarity": similarity,
                "distance": diff_bits.bit_count(),
                "start": char_start,
                "end": char_end,
            }
            yield text_idx, {"item_id": item["item_id"], **details}

    def _stretches(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield runs of windows containing an anchor, as (text index, item index, shingle starts, shingle ends)."""
        for hits, entries, _ in self._anchors.search(hashes):
            order = np.lexsort((hits, self._owners[entries]))
            hits = hits[order]
            item_indices = self._owners[entries[order]]
            text_indices = words.first_word.searchsorted(hits, "right") - 1
            sizes = self._sizes[item_indices]
            is_boundary = (
                (np.diff(item_indices) != 0)
                | (np.diff(text_indices) != 0)
                | (np.diff(hits) > sizes[1:])
            )
            for run_start, run_end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(hits)]
            ):
                text_idx = int(text_indices[run_start])
                size = int(sizes[run_start])
                low = words.first_word[text_idx]
                high = words.first_word[text_idx + 1] - self.rule.shingle_words + 1
                # Shingles at or after ``high`` cross into the next text.
                if hits[run_start] < high:
                    raw_starts = np.arange(
                        hits[run_start] - size + 1, hits[run_end - 1] + 1
                    )
                    starts = np.maximum(raw_starts, low)
                    ends = np.minimum(raw_starts + size, high)
                    long_enough = ends - starts >= min(
                        window_size(size, self.rule.size_tolerance), high - low
                    )
                    yield text_idx, int(item_indices[run_start]), starts[
                        long_enough
                    ], ends[long_enough]

    def _candidates(
        self, item: dict, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[float, int, int]]:
        """Return a run's candidate windows as (similarity upper bound, start, end), highest bound first.

        A window's similarity is bounded by the fraction of the item's weight it contains. Windows with the same
        shingles have the same similarity, so they are deduplicated by the sum of their hashes, keeping the first.
        Repetitive text therefore needs no more exact comparisons than a single repetition.
        """
        run_hashes = hashes[starts[0] : ends[-1]].view(np.int64)
        positions = item["hashes"].searchsorted(run_hashes) % len(item["hashes"])
        prefix_sums = np.zeros((2, len(run_hashes) + 1), np.int64)
        np.cumsum(
            [
                item["shares"][positions] * (item["hashes"][positions] == run_hashes),
                run_hashes,
            ],
            axis=1,
            out=prefix_sums[:, 1:],
        )
        matched_weights, hash_sums = (
            prefix_sums[:, ends - starts[0]] - prefix_sums[:, starts - starts[0]]
        )
        upper_bounds = np.minimum(matched_weights / _WEIGHT_SCALE, 1)
        selected = np.flatnonzero(upper_bounds >= self.rule.min_similarity)
        selected = selected[np.unique(hash_sums[selected], return_index=True)[1]]
        selected = selected[np.lexsort((selected, -upper_bounds[selected]))]
        return zip(
            upper_bounds[selected].tolist(),
            starts[selected].tolist(),
            ends[selected].tolist(),
            strict=True,
        )

    def _weight(self, shingles: Counter) -> float:
        return math.fsum(
            count * math.log1p(self._item_count / self._holders.get(shingle, 1))
            for shingle, count in shingles.items()
        )

    def _similarity(
        self, item_words: Sequence[str], window_words: Sequence[str]
    ) -> float:
        item_counts, window_counts = (
            Counter(_shingles(words, self.rule)) for words in (item_words, window_words)
        )
        return round(
            self._weight(item_counts & window_counts)
            / self._weight(item_counts | window_counts),
            _DIGITS,
        )


def _shingles(words: Sequence[str], rule: MatchConfig) -> Iterator[str]:
    return map(
        " ".join,
        zip(*(words[offset:] for offset in range(rule.shingle_words)), strict=False),
    )


def _fingerprint(hashes: np.ndarray) -> int:
    ((_, _, simhash),) = window_fingerprints(hashes, [len(hashes)])
    return simhash.view(np.int64).item()


def window_size(shingle_count: int, tolerance: float) -> int:
    """Return an item's minimum window size: its shingle count rounded down to a geometric grid set by ``tolerance``."""
    size = 1
    while (next_size := int(size / (1 - tolerance)) + 1) <= shingle_count:
        size = next_size
    return size
