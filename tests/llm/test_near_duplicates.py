import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from holdfast.llm import jobs, near_duplicates
from holdfast.llm.components import connected_components
from holdfast.llm.hamming import find_hamming_edges
from holdfast.runtime import create_small_df
from tests.llm.support import (
    index_by_doc_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def brute_force_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(hashes)))
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("radius", "segments", "max_bucket"),
    [(2, 2, 1000), (2, 2, 3), (3, 2, 5), (4, 3, 1000)],
)
def test_hamming_edges_give_same_components_as_brute_force(
    spark, radius, segments, max_bucket
):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(12))]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1)))
        )
    signed = {value - 2**64 * (value >> 63) for value in values}

    edges_df = find_hamming_edges(
        create_small_df(spark, zip(signed), "fingerprint long"),
        radius,
        segments,
        max_bucket,
    )
    edges = edges_df.distinct().collect()
    close_pairs = [
        pair for pair in combinations(signed, 2) if hamming_distance(*pair) <= radius
    ]
    assert all(hamming_distance(*edge) <= radius for edge in edges)
    assert brute_force_components(signed, edges) == brute_force_components(
        signed, close_pairs
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 160)),
        (900, 900),
    ]
    components = dict(
        connected_components(
            create_small_df(spark, edges, "node long, other long")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 160), 500], 100
    )


def test_fingerprints_match_brute_force(spark):
    texts = [
        "One",
        "ÄB Cd",
        "a b c d",
        "A\x0bb\tc\r\nd e\x1cf",
        "a a a a a b",
        *(row[1] for row in make_edge_case_rows()),
    ]
    docs = documents(spark, texts)
    results = index_by_doc_id(
        docs.select("doc_id", near_duplicates.fingerprint(docs.text).alias("bits"))
    )
    assert [results[doc].bits % 2**64 for doc in range(len(texts))] == list(
        map(brute_force_fingerprint, texts)
    )


def test_job_matches_brute_force(spark, tiny_dir):
    docs = jobs.read_table(spark, tiny_dir, "documents").collect()
    simhashes = {row.doc_id: brute_force_fingerprint(row.text) for row in docs}
    edges = [
        (src, dst)
        for src, dst in combinations(simhashes, 2)
        if hamming_distance(simhashes[src], simhashes[dst]) <= 2
    ]
    expected = {
        (doc, f"{simhashes[doc]:016x}", root)
        for doc, root in brute_force_components(simhashes, edges).items()
    }
    assert (
        edges
        and set(map(tuple, jobs.simhash_groups(spark, tiny_dir).collect())) == expected
    )


def test_keeps_first_document_of_each_duplicate_group(spark):
    rng = random.Random(2)
    long = generate_text(rng, 20_000)
    short = generate_text(rng, 300)
    deduped_df = near_duplicates.drop_near_duplicates(
        documents(spark, [short, long + " more", long, short.upper(), "alone"])
    )
    assert sorted(index_by_doc_id(deduped_df)) == [0, 1, 4]


def test_groups_edge_case_rows_and_preserves_schema(spark, without_broadcasts):
    docs = make_edge_case_documents(spark)
    groups = (
        near_duplicates.find_near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .collect()
    )
    blank_group = [(1, 1), (2, 1), (3, 1), (None, 1)]
    assert Counter(map(tuple, groups)) == Counter(
        [*blank_group, *((doc, doc) for doc in (4, 5, 5, 6, 6, 7, None))]
    )
    deduped_df = near_duplicates.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 5, 6, 6, 7, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).count() == 0
