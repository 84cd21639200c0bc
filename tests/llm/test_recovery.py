"""Test that every operator returns the same rows after mid-task failures and loss of cached blocks."""

import random

import pytest
from pyspark import TaskContext

from holdfast.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    sharding,
    surrogates,
    warc,
)
from holdfast.llm.license_texts import TEMPLATES
from holdfast.runtime import new_scratch_path, create_small_df
from tests.llm.support import DOCUMENT_COLUMNS, generate_text
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEM = generate_text(random.Random(9), 30)


def archived(docs):
    archive_dir = new_scratch_path(docs.sparkSession, "warc")
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    warc.write_archive(pages, archive_dir, warc.ArchiveConfig(frame_bytes=2000))
    return warc.read_archive(docs.sparkSession, archive_dir)


def contamination(docs):
    return decontamination.flag_contamination(
        docs,
        create_small_df(
            docs.sparkSession, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    )


OPERATORS = {
    "warc": archived,
    "quality": quality.screen,
    "decontamination": contamination,
    "near_duplicates": near_duplicates.drop_near_duplicates,
    "sharding": sharding.gather_shards,
    "secrets": secret_scan.scan_secrets,
    "mixing": lambda docs: mixing.mix_sources(docs, (5, 2, 1)),
    "surrogates": lambda docs: surrogates.replace_personal_data(docs, "test key"),
    "language": lambda docs: language.identify_languages(
        docs, language.train_language_model(docs)
    ),
    "licenses": licenses.scan_licenses,
}


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 400)
    # The email address and password are fake test values.
    passages = (
        BENCHMARK_ITEM,
        "write to ann@example.org",
        "password = kq83ma71x",
        TEMPLATES[0].text,
    )
    texts = [
        duplicate_text,
        *(generate_text(rng, rng.randint(30, 90)) for _ in range(80)),
        duplicate_text,
    ]
    texts += [f"{generate_text(rng, 40)} {passage}" for passage in passages]
    return create_small_df(
        spark,
        [(doc, text, "aa", "ab"[doc % 2]) for doc, text in enumerate(texts)],
        DOCUMENT_COLUMNS,
    )


def inject_task_failures(docs):
    """Return the same rows, but fail each task that reads them on its first attempt, after it yields half a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise RuntimeError("lost on purpose")
            yield batch

    return docs.mapInArrow(fail_first_attempt, docs.schema)


def drop_cached_blocks(spark):
    for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_output_is_unchanged_after_task_failures_and_cache_loss(spark, docs, operator):
    recovered_df = operator(inject_task_failures(docs))
    drop_cached_blocks(spark)
    actual = collect_rows(recovered_df)
    assert actual
    assert_same_rows(actual, collect_rows(operator(docs)))
