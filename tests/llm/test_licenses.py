import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs, licenses
from holdfast.llm.license_texts import PHRASES, LicenseTemplate
from tests.llm.support import (
    index_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)


def words_in(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filtering_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def random_text(num_words):
        return " ".join(rng.choices("abcdefgh", weights=range(8, 0, -1), k=num_words))

    templates = [
        LicenseTemplate(f"t{index}", "any", random_text(rng.randint(2, 12)))
        for index in range(25)
    ]
    texts = [random_text(rng.randint(0, 150)) for _ in range(60)]
    stride = 2 * max(len(template.text.split()) for template in templates)
    expected = set()
    for doc, text in enumerate(texts):
        bigrams = list(pairwise(text.split()))
        for start in range(0, len(bigrams), stride):
            for index, template in enumerate(templates):
                template_bigrams = set(pairwise(template.text.split()))
                containment = len(
                    template_bigrams & set(bigrams[start : start + 2 * stride])
                ) / len(template_bigrams)
                if containment >= threshold:
                    expected.add((doc, start, index, containment))

    rules = licenses.LicenseRules(tuple(templates), min_containment=threshold)
    notices = (
        licenses.scan_licenses(documents(spark, texts), rules)
        .select("doc_id", F.inline("notices"))
        .drop("label")
    )
    assert len(expected) > 100 and sorted(map(tuple, notices.collect())) == sorted(
        expected
    )


def test_wrapped_and_edited_notices_get_closest_template_label(spark):
    filler = generate_text(random.Random(2), 500)
    cases = {
        "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU "
        "Lesser General Public\n# Licence as published by the Free Software Foundation": [
            "lgpl"
        ],
        " * REDISTRIBUTION AND USE in source and binary forms, with or\n * without changes, are permitted provided "
        "that the following conditions are met:": ["bsd"],
        "Licensed under CC BY-NC 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc",
        ],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "Released under the BSD License; rights are all reserved.": [],
        "See the Apache License.": ["apache"],
    }
    results = index_by_doc_id(
        licenses.scan_licenses(
            documents(spark, [f"{filler} {text} {filler}" for text in cases])
        )
    )
    assert [results[doc].labels for doc in range(len(cases))] == list(cases.values())


def test_job_phrase_positions_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "MIT ",
        "license",
        "License_",
        "apache\n",
        "general public ",
        "é",
        " ",
        "ＭIT ",
        "2",
        "\x00",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(200)),
    ]
    texts.append("under the MIT License")
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = index_by_doc_id(jobs.license_findings(spark, str(tmp_path)))
    for doc, words in enumerate(map(words_in, texts)):
        matches = {
            start: label
            for start in range(len(words))
            for phrase, label in PHRASES
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        offset_range = min(matches, default=None), max(matches, default=None)
        assert tuple(results[doc])[1:7] == (
            len(words),
            len(matches),
            *offset_range,
            labels,
            labels,
        )
    assert (results[0].score, results[len(texts) - 1].score) == (0, 1)


def test_returns_one_result_per_edge_case_row(spark, without_broadcasts):
    docs = make_edge_case_documents(spark).withColumn(
        "text", F.concat("text", F.lit(" All rights reserved"))
    )
    rows = licenses.scan_licenses(docs).collect()
    assert (
        sorted(row.labels for row in rows) == [[]] * 2 + [["all-rights-reserved"]] * 9
    )
    assert max(notice.word for row in rows for notice in row.notices) > 69_000


def test_handles_empty_input_and_no_templates(spark):
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
    phrases_only = licenses.LicenseRules(templates=())
    assert licenses.scan_licenses(
        documents(spark, ["MIT license"]), phrases_only
    ).first().labels == ["mit"]
