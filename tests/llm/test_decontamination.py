import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import decontamination, hamming, jobs, windows
from holdfast.llm.characters import TokenizedTexts
from holdfast.llm.decontamination import MatchConfig
from holdfast.llm.hamming import HammingIndex
from holdfast.runtime import create_small_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def make_benchmark(spark, texts):
    return create_small_df(spark, list(enumerate(texts)), "item_id long, text string")


@pytest.mark.parametrize("at_once", [1, 50, hamming.PAIRS_AT_ONCE])
@pytest.mark.parametrize("radius", [0, 2, 7, 11])
def test_index_finds_all_fingerprints_within_radius(monkeypatch, radius, at_once):
    monkeypatch.setattr(hamming, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(radius)
    entries = [rng.getrandbits(64) for _ in range(60)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        for _ in range(2000)
    )
    queries = [rng.choice(entries) ^ mask for mask in flip_masks]
    distances = {
        (q, e, (queries[q] ^ entries[e]).bit_count())
        for q in range(2000)
        for e in range(60)
    }
    batches = HammingIndex(np.array(entries, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    matches = {match for batch in batches for match in zip(*batch, strict=True)}
    assert matches == {match for match in distances if match[2] <= radius}


def test_large_bucket_returns_all_matches_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(hamming, "PAIRS_AT_ONCE", 1000)
    batches = HammingIndex(np.full(300, 7, np.uint64), 0).search(
        np.full(500, 7, np.uint64)
    )
    sizes = [len(queries) for queries, _, _ in batches]
    assert sum(sizes) == 300 * 500 and max(sizes) <= 1000 + 300


@pytest.mark.parametrize("sizes", [[1, 4, 255], [9, 300], [900]])
def test_window_fingerprint_is_bitwise_majority(monkeypatch, sizes):
    monkeypatch.setattr(windows, "WINDOWS_AT_ONCE", 100)
    hashes = np.random.default_rng(1).integers(0, 2**64, 700, np.uint64) | np.uint64(
        0xF
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    expected = [
        (
            size,
            start,
            np.packbits(2 * bits[start : start + size].sum(axis=0) > size).view(
                np.uint64
            )[0],
        )
        for size in sizes
        for start in range(len(hashes) - size + 1)
    ]
    batches = windows.window_fingerprints(hashes, sizes)
    assert (
        sorted(
            (size, *entry)
            for size, offset, batch in batches
            for entry in enumerate(batch, offset)
        )
        == expected
    )


def test_shingle_hash_is_position_independent():
    hashes = windows.ShingleHasher(2)(
        TokenizedTexts.of(["Été x1, ab", "ab x1 -- ÉTÉ\nX1"], "LN")
    )
    assert hashes[0] == hashes[5] and len(set(hashes)) == 5


def test_window_size_is_within_tolerance_of_item_size():
    assert all(
        0.9 * size <= decontamination.window_size(size, 0.1) <= size
        for size in range(1, 500)
    )
    assert decontamination.window_size(137, 0) == 137


@pytest.mark.parametrize(
    "rule", [MatchConfig(), MatchConfig(size_tolerance=0, block_words=200)]
)
def test_detects_exact_and_near_copies_without_false_positives(spark, rule):
    rng = random.Random(3)
    items = [generate_text(rng, size) for size in (5, 18, 60, 400, 150)]
    prefix = generate_text(rng, 90) + " 😀 "
    suffix = " " + generate_text(rng, 70)
    edited = items[4].split()
    edited[70] = "changed"
    midpoint = len(items[2].split()) // 2
    texts = [
        prefix + items[0] + suffix,
        items[1],
        prefix + re.sub(r"\W+", " -\n", items[2].upper()),
        items[3] + suffix + " " + items[1],
        prefix + " ".join(edited) + suffix,
        prefix + " ".join(items[2].split()[:midpoint]),
        " ".join(items[2].split()[midpoint:]) + suffix,
        " ".join(rng.sample(items[2].split(), 60)),
        prefix,
    ]
    leaks = decontamination.find_leaks(
        documents(spark, texts).coalesce(1), make_benchmark(spark, items), rule
    ).collect()
    matches = {(leak.doc_id, leak.item_id): leak for leak in leaks}
    assert (
        sorted(matches) == [(0, 0), (1, 1), (2, 2), (3, 1), (3, 3), (4, 4)]
        and len(leaks) == 6
    )
    assert texts[0][matches[0, 0].start : matches[0, 0].end] == items[0].rstrip(".")
    assert (matches[2, 2].similarity, matches[2, 2].distance) == (1, 0)
    assert matches[4, 4].similarity == pytest.approx(141 / 151)


def test_shingles_shared_by_many_items_are_downweighted(spark):
    rng = random.Random(4)
    prompt = "choose the one best answer to"
    items = [f"{prompt} {generate_text(rng, 80)}" for _ in range(9)]
    (leak,) = decontamination.find_leaks(
        documents(spark, [items[0][7:]]), make_benchmark(spark, items)
    ).collect()
    common_idf = math.log(1 + 9 / 9)
    rare_idf = math.log(1 + 9 / 1)
    assert leak.similarity == pytest.approx(
        (common_idf + 80 * rare_idf) / (2 * common_idf + 80 * rare_idf)
    )


def test_repetitive_text_is_fully_scanned(spark):
    suffix = "a b c d e f g h i j k l m n o"
    items = ["spam " * 60, "spam " * 45 + suffix]
    texts = ["spam " * 100_000, "spam " * 100_000 + suffix]
    leaks = decontamination.find_leaks(
        documents(spark, texts), make_benchmark(spark, items)
    )
    assert sorted(map(tuple, leaks.collect())) == [
        (0, 0, 1, 0, 0, 299),
        (1, 0, 1, 0, 0, 299),
        (1, 1, 1, 0, len(texts[1]) - len(items[1]), len(texts[1])),
    ]


def test_leaks_match_brute_force(spark):
    rng = random.Random(6)
    config = MatchConfig(size_tolerance=0)
    items = [rng.choices(["x", "y"], k=size) for size in (12, 20, 20, 45)]
    texts = []
    for _ in range(40):
        words = [word for item in rng.choices(items, k=4) for word in item]
        texts.append([word if rng.random() < 0.96 else "z" for word in words])

    def shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def weight(counts):
        return math.fsum(
            count * math.log1p(len(items) / (item_freq[key] or 1))
            for key, count in counts.items()
        )

    def best_similarity(text, item):
        spans = (
            shingles(text[i : i + len(item)]) for i in range(len(text) - len(item) + 1)
        )
        return max(
            (
                weight(span & shingles(item)) / weight(span | shingles(item))
                for span in spans
            ),
            default=0,
        )

    item_freq = Counter(shingle for item in items for shingle in shingles(item))
    scores = {
        (doc, i): best_similarity(text, item)
        for doc, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: similarity
        for pair, similarity in scores.items()
        if similarity >= config.min_similarity
    }
    docs = documents(spark, map(" ".join, texts))
    benchmark = make_benchmark(spark, map(" ".join, items))
    leaks = decontamination.find_leaks(docs, benchmark, config).collect()
    assert min(expected.values()) < 1
    assert {
        (leak.doc_id, leak.item_id): leak.similarity for leak in leaks
    } == pytest.approx(expected)


def test_detects_all_edited_copies_meeting_similarity_threshold(spark):
    # The items and their corrupted copies are synthetic test data.
    rng = random.Random(7)
    items = [[f"w{size}x{i}" for i in range(size)] for size in (48, 49, 50, 56, 59)]
    copies = [
        [*item[:i], "changed", *item[i + 1 :]]
        for item in items
        for i in range(len(item))
    ]
    texts = [
        generate_text(rng, 20).split() + copy + generate_text(rng, 20).split()
        for copy in copies
    ]

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def best_similarity(text, item):
        item_shingles = shingles(item)
        spans = (
            shingles(text[i : i + len(item)]) for i in range(len(text) - len(item) + 1)
        )
        return max(
            len(span & item_shingles) / len(span | item_shingles) for span in spans
        )

    scores = {
        (doc, i): best_similarity(text, item)
        for doc, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: similarity for pair, similarity in scores.items() if similarity >= 0.8
    }
    docs = documents(spark, map(" ".join, texts))
    benchmark = make_benchmark(spark, map(" ".join, items))
    leaks = decontamination.find_leaks(docs, benchmark).collect()
    assert min(expected.values()) == 0.8 and len(expected) < len(texts)
    assert {
        (leak.doc_id, leak.item_id): leak.similarity for leak in leaks
    } == pytest.approx(expected)


def test_detects_item_without_long_shared_prompt(spark):
    rng = random.Random(8)
    prompt = generate_text(rng, 34, "bb")
    items = [f"{prompt} {generate_text(rng, 40)}" for _ in range(200)]
    suffixes = [" ".join(item.split()[30:]) for item in items[:20]]
    leaks = decontamination.find_leaks(
        documents(spark, suffixes), make_benchmark(spark, items)
    ).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (i, i) for i in range(20)
    ]


def test_items_are_read_and_hashed_only_on_executors(spark, monkeypatch):
    rng = random.Random(9)
    items = [generate_text(rng, 30) for _ in range(6)]
    docs = documents(spark, [*items, generate_text(rng, 30)])
    benchmark = make_benchmark(spark, items)
    driver_pid = os.getpid()
    original_call = windows.ShingleHasher.__call__

    def hash_on_executor(hasher, words):
        assert os.getpid() != driver_pid
        return original_call(hasher, words)

    monkeypatch.setattr(
        type(benchmark), "toArrow", lambda _: pytest.fail("The items were collected.")
    )
    monkeypatch.setattr(windows.ShingleHasher, "__call__", hash_on_executor)
    leaks = decontamination.find_leaks(
        docs, benchmark, MatchConfig(block_words=70)
    ).collect()
    assert sorted((leak.doc_id, leak.item_id, leak.distance) for leak in leaks) == [
        (i, i, 0) for i in range(6)
    ]


def test_handles_edge_case_documents_and_items(spark, without_broadcasts):
    docs = make_edge_case_documents(spark)
    rows = make_edge_case_rows()
    long_doc_suffix = " ".join(rows[3][1].split()[-30:])
    items = [
        (None, long_doc_suffix),
        (1, rows[4][1]),
        (1, rows[4][1]),
        (2, rows[8][1]),
        (3, None),
        (4, ""),
        (5, "ka"),
    ]
    benchmark = create_small_df(
        spark, [*items, (6, rows[6][1])], "item_id long, text string"
    )
    clean_df = decontamination.decontaminate(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        [1, 2, 3, 6, None, 7]
    )


def test_empty_tables(spark):
    text = "one two three four five six"
    assert (
        decontamination.decontaminate(
            documents(spark, [text]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        decontamination.flag_contamination(
            documents(spark, []), make_benchmark(spark, [text])
        ).count()
        == 0
    )


def test_job_flags_exactly_the_contaminated_documents(spark, small_dir):
    def read_normalized_texts(table):
        rows = jobs.read_table(spark, small_dir, table).collect()
        return {
            row[0]: " {} ".format(" ".join(re.findall(r"\w+", row.text.lower())))
            for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc: sum(item in text for item in items)
        for doc, text in read_normalized_texts("documents").items()
    }
    results = jobs.benchmark_contamination(spark, small_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.n_items for row in results} == expected
    )
    assert all(row.contaminated == (row.n_items > 0) for row in results)
