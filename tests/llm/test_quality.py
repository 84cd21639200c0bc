import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import covariance, jobs, quality
from holdfast.runtime import create_small_df
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    index_by_doc_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def brute_force_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "a\n", "😀#  ", "\x0b", "\r\n", "\n\n"]
    texts = [
        *(
            "".join(rng.choices(fragments[: rng.randint(2, 8)], k=rng.randint(0, 90)))
            for _ in range(150)
        ),
        *(" ".join("w" * count) for count in (7, 8, 9)),
        *(row[1] for row in make_edge_case_rows()),
    ]
    results = index_by_doc_id(
        documents(spark, texts).select(
            "doc_id", quality.text_statistics(F.col("text")).alias("counts")
        )
    )
    assert [tuple(results[doc].counts)[:5] for doc in range(len(texts))] == list(
        map(brute_force_counts, texts)
    )


def test_chi_square_quantiles_match_reference_values():
    assert covariance.chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert covariance.chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_covariance_is_robust_to_20_percent_clustered_outliers(
    spark, without_broadcasts
):
    rng = np.random.default_rng(3)
    true_cov = np.array([[100.0, 80.0], [80.0, 100.0]])
    inliers = {
        "a": rng.multivariate_normal([0, 0], true_cov, 1600),
        "b": rng.multivariate_normal([500, 9], true_cov, 800),
    }
    outliers = rng.normal([30, -30], 2, (400, 2))
    rows = [
        (group, point)
        for group, points in (*inliers.items(), ("a", outliers))
        for point in points.tolist()
    ]
    fits = covariance.fit_robust_covariance(
        create_small_df(spark, rows, "group string, x array<double>"), 2
    ).collect()
    assert {fit.group: fit.rows for fit in fits} == {"a": 2000, "b": 800}
    for fit in fits:
        estimated_cov = np.reshape(fit.scatter, (2, 2))
        assert fit.centre == pytest.approx(inliers[fit.group].mean(axis=0), abs=0.7)
        assert estimated_cov == pytest.approx(np.cov(inliers[fit.group].T), rel=0.15)
        assert np.reshape(fit.precision, (2, 2)) == pytest.approx(
            np.linalg.inv(estimated_cov + np.eye(2))
        )


def test_scores_documents_by_source_with_language_fallback(spark):
    rng = random.Random(4)

    def make_text(uppercase):
        text = generate_text(rng, rng.randint(60, 300))
        return text.upper() if uppercase else text

    cases = (
        [("web", False)] * 300
        + [("telex", True)] * 40
        + [("web", True), ("telex", False)]
    )
    cases += [("tiny", False), ("tiny", True)]
    rows = [
        (doc, make_text(uppercase), "aa", source)
        for doc, (source, uppercase) in enumerate(cases)
    ]
    rows += [
        (400, generate_text(rng, 19), "aa", "web"),
        (401, generate_text(rng, 30) * 3, "aa", "web"),
        (402, make_text(True), "zz", "web"),
    ]
    results = index_by_doc_id(
        quality.screen(create_small_df(spark, rows, DOCUMENT_COLUMNS))
    )
    assert sorted(doc for doc, row in results.items() if not row.kept) == [
        340,
        341,
        343,
        400,
        401,
    ]
    assert sorted(doc for doc, row in results.items() if row.base_failed) == [400, 401]
    assert results[400].distance is None and results[402].distance is None


def test_handles_edge_case_rows_and_zero_variance_groups(spark):
    rows = quality.screen(
        make_edge_case_documents(spark), quality.QualityRules(min_group=1)
    ).collect()
    assert Counter(row.doc_id for row in rows if row.kept) == Counter(
        [4, 5, 5, 6, 6, None]
    )
    assert Counter(row.doc_id for row in rows if row.base_failed) == Counter(
        [1, 2, 3, 7, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.screen(documents(spark, [])).count() == 0


def test_job_agrees_with_quality_labels(spark, small_dir):
    scored_df = jobs.quality_outliers(spark, small_dir).filter("NOT base_failed")
    labelled_df = scored_df.join(jobs.read_table(spark, small_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2
