import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs, language
from holdfast.llm.language import LanguageIdConfig
from holdfast.runtime import create_small_df
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    index_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, generate_text(rng, 300, lang), lang, None)
        for lang in ("aa", "bb", "cc")
        for _ in range(20)
    ]
    rows += [
        (1, generate_text(rng, 300, "dd"), None, None),
        (2, "12 34", "digits", None),
        (3, None, "nothing", None),
    ]
    return language.train_language_model(create_small_df(spark, rows, DOCUMENT_COLUMNS))


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_expectation_maximisation_converges_to_maximum_likelihood():
    likelihoods = np.random.default_rng(1).random((2, 400)) ** np.array([[3], [4]])
    shares, log_lik = language.estimate_shares(
        likelihoods, LanguageIdConfig(tolerance=1e-7, max_iterations=5000)
    )
    grid = {
        share: np.log(np.array([share, 1 - share]) @ likelihoods).sum()
        for share in np.linspace(0, 1, 1001)
    }
    assert shares[0] == pytest.approx(
        max(grid, key=grid.get), abs=1e-3
    ) and log_lik >= max(grid.values())


@pytest.mark.parametrize(
    "words", [{"bb": 200}, {"aa": 140, "cc": 60}, {"cc": 100, "bb": 60, "aa": 40}]
)
def test_recovers_languages_and_proportions(model, words):
    rng = random.Random(2)
    (prediction,) = model.verdicts(
        [" ".join(generate_text(rng, count, lang) for lang, count in words.items())]
    )
    assert [entry["lang"] for entry in prediction["languages"]] == list(words)
    assert {
        entry["lang"]: 200 * entry["share"] for entry in prediction["languages"]
    } == pytest.approx(words, abs=4)
    assert (prediction["lang_pred"], prediction["score"]) == tuple(
        prediction["languages"][0].values()
    )


def test_single_loanword_does_not_add_a_language(model):
    (prediction,) = model.verdicts(
        [generate_text(random.Random(3), 200) + " verlichkeit"]
    )
    assert prediction["languages"] == [{"lang": "aa", "share": 1.0}]


def test_predictions_are_independent_of_batching(model):
    texts = ["ka", "berlich ung", "", "éeau ko"]
    assert list(model.verdicts(texts)) == [
        next(model.verdicts([text])) for text in texts
    ]


def test_filters_out_texts_mostly_in_unknown_languages(spark, model):
    rng = random.Random(4)
    mixed = " ".join(generate_text(rng, 50, lang) for lang in ("aa", "bb", "cc"))
    docs = documents(
        spark,
        [
            mixed,
            generate_text(rng, 80, "dd"),
            generate_text(rng, 80, "dd") + " " + generate_text(rng, 20),
            "́ 42",
        ],
    )
    results = index_by_doc_id(language.identify_languages(docs, model))
    assert results[1].lang_pred in model.languages and (
        results[1].score,
        results[1].languages,
    ) == (0, [])
    assert (
        results[2].score == pytest.approx(0.2, abs=0.02)
        and results[3].lang_pred == "und"
    )
    assert list(index_by_doc_id(language.filter_identified_languages(docs, model))) == [
        0
    ]


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    rows = language.identify_languages(docs, model).collect()
    assert Counter((row.lang_pred, row.score) for row in rows) == {
        ("und", 0): 5,
        ("aa", 1): 6,
    }
    filtered_df = language.filter_identified_languages(
        docs, language.train_language_model(docs)
    )
    assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == 6


def test_handles_invalid_utf8(spark, model):
    # Synthetic text containing a byte that is not valid UTF-8.
    docs = spark.sql("SELECT concat('kato mina ', string(X'FF'), ' shisu') AS text")
    assert (
        language.identify_languages(docs, model).select("lang_pred").first()[0] == "aa"
    )


def test_handles_empty_training_and_inference_input(spark):
    empty_model = language.train_language_model(documents(spark, []))
    assert (
        language.identify_languages(documents(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language.identify_languages(documents(spark, []), empty_model).collect() == []
    )


def test_training_raises_when_max_languages_is_exceeded(spark):
    docs = documents(spark, "abc").withColumn("lang", F.col("text"))
    with pytest.raises(ValueError, match="max_languages"):
        language.train_language_model(docs, LanguageIdConfig(max_languages=2))


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs = jobs.read_table(spark, small_dir, "documents")
    held_out = {
        row.doc_id: row.lang
        for row in docs.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    }
    mislabelled = F.when(F.col("doc_id").isin(*held_out), "leak").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", mislabelled).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = index_by_doc_id(jobs.language_mixtures(spark, str(tmp_path)))
    assert {doc for doc, row in results.items() if row.held_out} == set(held_out)
    assert all(
        row.lang_pred != "leak" and 0 <= row.score <= 1 for row in results.values()
    )
    assert sum(
        results[doc].lang_pred == lang for doc, lang in held_out.items()
    ) > 0.97 * len(held_out)
