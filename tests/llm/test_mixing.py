import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from holdfast.llm import jobs, mixing
from holdfast.runtime import create_small_df
from tests.llm.support import DOCUMENT_COLUMNS, documents, make_edge_case_documents


def brute_force_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = (
        ["b"] * 300
        + ["B"] * 200
        + ["a10"] * 30
        + ["a2"] * 250
        + ["é"] * 120
        + [None] * 100
    )
    rows = [
        (doc, "w " * int(rng.lognormvariate(4, 1)), "aa", source)
        for doc, source in enumerate(sources)
    ]
    rows += [(doc, "same text", "aa", "a2") for doc in range(2000, 2500)]
    return create_small_df(spark, rows, DOCUMENT_COLUMNS)


@pytest.fixture(scope="module")
def plan(corpus):
    return mixing.plan_mix(corpus, (5, 2, 1)).collect()


def test_targets_are_proportional_to_weight_and_capped_per_source(plan):
    groups = group_by_source(plan)
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    assert {(row.source, row.source_size) for row in plan} == set(sizes.items())
    assert {source: rows[0].target for source, rows in groups.items()} == pytest.approx(
        brute_force_targets(sizes)
    )


def test_sampling_rates_are_exponentially_tilted_to_meet_target(plan):
    tilt_signs = set()
    for rows in group_by_source(plan).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        if tilts := [
            math.log(row.rate) / row.size for row in rows if row.size and row.rate < 2
        ]:
            assert all(
                row.rate == pytest.approx(min(2, math.exp(tilts[0] * row.size)))
                for row in rows
            )
            tilt_signs.add(tilts[0] > 0)
    assert tilt_signs == {True, False}


def test_copy_counts_are_rounded_rates_and_approximate_target(plan):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in plan
    )
    for rows in group_by_source(plan).values():
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=0.005
        )


def test_mix_matches_plan_regardless_of_partitioning_and_join_strategy(
    corpus, plan, without_broadcasts
):
    mixed_df = mixing.mix_sources(corpus.repartition(5), (5, 2, 1))
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in plan}
    )


def test_handles_edge_case_rows_with_weights_table(spark):
    docs = make_edge_case_documents(spark)
    weights = create_small_df(
        spark, [("web", 3), (None, 1), ("absent", 9)], "source string, weight int"
    )
    mixed_df = mixing.mix_sources(docs, weights)
    assert mixed_df.dtypes == docs.dtypes
    # "books" has no weight, so the other sources are upsampled to their cap. Texts without words are sampled once.
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 1,
        2: 1,
        3: 1,
        5: 4,
        6: 4,
        7: 2,
        None: 3,
    }


def test_corpus_without_words_or_rows_produces_empty_mix(spark):
    assert [
        (row.target, row.copies)
        for row in mixing.plan_mix(documents(spark, [None]), (1,)).collect()
    ] == [(0, 0)]
    assert mixing.mix_sources(documents(spark, []), (5, 2, 1)).count() == 0


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mixing.plan_mix(documents(spark, ["a b"]), (-1,))


def test_job_samples_each_source_to_its_target(spark, small_dir):
    groups = group_by_source(jobs.balanced_mix(spark, small_dir).collect())
    targets = brute_force_targets(
        {source: sum(row.size for row in rows) for source, rows in groups.items()}
    )
    sampled_sizes = {
        source: sum(row.taken for row in rows) for source, rows in groups.items()
    }
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
