import random
from collections import Counter

import corpus_pipeline
from holdfast.runtime import create_small_df
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(random.Random(9), 30)


def write_data_dir(spark, data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc, generate_text(rng, rng.randint(40, 90)), "aa", "ab"[doc % 2])
        for doc in range(60)
    ]
    rows += [
        (100, generate_text(rng, 60, "dd"), None, "a"),
        (101, "12 34", "aa", "a"),
        (102, rows[7][1].upper(), "aa", "a"),
        (103, f"{generate_text(rng, 50)} {BENCHMARK_ITEM}", "aa", "b"),
    ]
    docs = create_small_df(spark, rows, DOCUMENT_COLUMNS)
    data_dir = write_data_dir(spark, tmp_path, docs)
    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert [sorted(id_counts[stage] - id_counts[stage + 1]) for stage in range(3)] == [
        [100, 101],
        [102],
        [103],
    ]
    assert (
        all(id_counts[4][doc] == 2 for doc in range(0, 60, 2))
        and id_counts[4].total() < 100
    )
    assert id_counts[5] == id_counts[4] and docs.select("shard").distinct().count() > 20


def test_handles_edge_case_rows_and_preserves_columns(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    result = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, docs))
    assert sorted(result.columns) == sorted(docs.columns)
    assert {row.doc_id for row in result.collect()} == {4, 5, 6, None}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, documents(spark, []))
        ).count()
        == 0
    )
