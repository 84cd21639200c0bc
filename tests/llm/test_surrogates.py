"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import hmac
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs, surrogates
from holdfast.llm.person_names import CYRILLIC, GREEK, LATIN
from holdfast.llm.personal_data import GIVEN_NAMES
from holdfast.runtime import create_small_df
from tests.llm.support import (
    index_by_doc_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

KEY = "a key for tests"
TEXTS = [
    "Mary Johnson met Dr. Okafor. Later Ms. Johnson left; JOHNSON and Mary are one, unlike Peter Johnson.",
    "Ольга Иванова и Иван Петров. Ελένη Παπαδοπούλου.",
    "😀 Call +1 (212) 555-0142 or 212.555.0142, not +44 20 7946 0958.",
    "Cards 4111 1111 1111 1111, 4111111111111111 and 5500000000000001; SSN 078-05-1120.",
    "Write to Jo.Doe7@mail.example.org or jo.doe7@mail.example.org, or пётр@example.com, from 10.0.255.31.",
    "Mary had version 1.2.3.4.5 of 3.14159265358979323 in New York, at 10:30 on 2024-01-02.",
    "Mary Johnson again, on 212-555-0142.",
]


def shape(value):
    return re.sub(
        r"[^\W\d]",
        lambda match: "A" if match[0].isupper() else "a",
        re.sub(r"\d", "9", value),
    )


def luhn_valid(number):
    digits = [int(digit) for digit in reversed(number.replace(" ", ""))]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


@pytest.fixture(scope="module")
def rewritten(spark):
    return index_by_doc_id(
        surrogates.replace_personal_data(documents(spark, TEXTS), KEY)
    )


@pytest.fixture(scope="module")
def values(rewritten):
    return {
        doc_id: [row.text[span.start : span.end] for span in row.surrogates]
        for doc_id, row in rewritten.items()
    }


def test_same_person_gets_consistent_surrogates(rewritten, values):
    female_name, surname, doctor_name, *_, male_name, _ = values[0]
    assert rewritten[0].text == (
        f"{female_name} {surname} met Dr. {doctor_name}. Later Ms. {surname} left; {surname.upper()} and {female_name} are one, "
        f"unlike {male_name} {surname}."
    )
    assert (
        len(
            {
                female_name,
                male_name,
                surname,
                doctor_name,
                "Mary",
                "Peter",
                "Johnson",
                "Okafor",
            }
        )
        == 8
    )
    assert (
        female_name.lower() in LATIN.female
        and male_name.lower() in LATIN.male
        and surname.istitle()
        and surname.endswith("son")
    )
    assert values[6] == [female_name, surname, values[2][1].replace(".", "-")]


def test_names_preserve_gender_and_script(values):
    olga, ivanova, ivan, petrov, eleni, papadopoulou = values[1]
    assert (
        olga.lower() in CYRILLIC.female
        and ivan.lower() in CYRILLIC.male
        and eleni.lower() in GREEK.female
    )
    assert re.fullmatch("[А-Я][а-я]+ова", ivanova) and re.fullmatch(
        "[А-Я][а-я]+ов", petrov
    )
    assert re.fullmatch("[Α-Ω][α-ω]+οπούλου", papadopoulou)
    assert not set(values[1]) & set(re.findall(r"\w+", TEXTS[1]))


def test_numbers_and_addresses_preserve_format(rewritten, values):
    for doc_id in (2, 3, 4):
        assert shape(rewritten[doc_id].text) == shape(TEXTS[doc_id])
        assert not any(value in TEXTS[doc_id] for value in values[doc_id])
    prefixed_phone, dotted_phone, uk_phone = values[2]
    assert re.sub(r"\D", "", prefixed_phone) == "1" + dotted_phone.replace(
        ".", ""
    ) and uk_phone.startswith("+44 ")
    spaced_card, plain_card, invalid_card, _ = values[3]
    assert (
        spaced_card.replace(" ", "") == plain_card
        and luhn_valid(plain_card)
        and not luhn_valid(invalid_card)
    )
    mixed_case_email, lowercase_email, cyrillic_email, ip_address = values[4]
    assert (
        mixed_case_email.lower() == lowercase_email
        and lowercase_email.endswith(".org")
        and re.fullmatch(r"[а-я]{4}@[a-z]{7}\.com", cyrillic_email)
    )
    assert max(map(int, ip_address.split("."))) <= 255
    assert [span.kind for span in rewritten[3].surrogates] == [
        "card",
        "card",
        "card",
        "ssn",
    ]


def test_text_resembling_pii_is_unchanged(rewritten):
    assert (rewritten[5].text, rewritten[5].surrogates) == (TEXTS[5], [])


def test_surrogates_are_deterministic_per_key(spark, rewritten, without_broadcasts):
    docs_df = documents(spark, TEXTS).repartition(3)
    assert index_by_doc_id(surrogates.replace_personal_data(docs_df, KEY)) == rewritten
    rekeyed = index_by_doc_id(surrogates.replace_personal_data(docs_df, "another key"))
    assert [
        doc_id
        for doc_id in sorted(rekeyed)
        if rekeyed[doc_id].text == rewritten[doc_id].text
    ] == [5]


def test_hmac_sha256_matches_stdlib(spark):
    expected = hmac.new(
        hashlib.sha256(KEY.encode()).digest(), "a\né".encode(), "sha256"
    ).hexdigest()
    assert (
        spark.range(1)
        .select(surrogates.hmac_sha256(KEY, F.lit("a"), F.lit("é")))
        .first()[0]
        == expected
    )


def test_collisions_are_retried_then_fall_back_to_tags(spark):
    addresses = [
        ".".join(f"{number:04d}")
        for number in random.Random(1).sample(range(10_000), 2500)
    ]
    entities = [
        *(("ip", address) for address in addresses),
        *(("given_name", name) for name in GIVEN_NAMES),
    ]
    rows = surrogates.assign_surrogates(
        create_small_df(spark, entities, "kind string, value string"), KEY, 3
    ).collect()
    assert sorted((row.kind, row.value) for row in rows) == sorted(entities)
    assert len({row.surrogate for row in rows} - set(addresses)) == len(entities)
    assert all(row.surrogate != row.value for row in rows)
    tag_counts = Counter(
        row.surrogate.startswith("[ip-") for row in rows if row.kind == "ip"
    )
    assert 0 < tag_counts[True] < 300


def test_preserves_edge_case_rows_and_columns(spark):
    docs_df = make_edge_case_documents(spark).withColumn(
        "text", F.concat("text", F.lit(" 10.1.2.3"))
    )
    result_df = surrogates.replace_personal_data(docs_df, KEY)
    rows = result_df.collect()
    assert result_df.drop("surrogates").dtypes == docs_df.drop("surrogates").dtypes
    assert Counter((row.doc_id, row.text and row.text[:-9]) for row in rows) == Counter(
        row[:2] for row in make_edge_case_rows()
    )
    assert len({row.text[-8:] for row in rows if row.text} - {"10.1.2.3"}) == 1
    assert all(
        len(row.surrogates) == (row.text is not None) and row.names == "names"
        for row in rows
    )


def test_handles_document_with_thousands_of_entities(spark):
    rng = random.Random(2)
    text = " ".join(
        f"user{i}@example.org {generate_text(rng, 3).lower()}" for i in range(4000)
    )
    (row,) = (
        surrogates.replace_personal_data(documents(spark, [text, ""]), KEY)
        .filter("text != ''")
        .collect()
    )
    assert (
        shape(row.text) == shape(text)
        and len(set(re.findall(r"\S+@\S+", row.text))) == 4000
    )


def test_empty_input_returns_no_rows(spark):
    assert surrogates.replace_personal_data(documents(spark, []), KEY).count() == 0


def test_job_replaces_all_pii_and_preserves_other_text(spark, small_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    results = index_by_doc_id(jobs.surrogate_texts(spark, small_dir))
    for doc in jobs.read_table(spark, small_dir, "documents").collect():
        text = results[doc.doc_id].text
        assert pii_pattern.sub("", text) == pii_pattern.sub("", doc.text)
        assert not set(pii_pattern.findall(text)) & set(pii_pattern.findall(doc.text))
    assert sum(row.n_replaced for row in results.values()) > 20


def test_distinguishes_names_with_shared_prefixes_in_long_list(spark):
    rng = random.Random(7)
    random_names = {
        "".join(rng.choices("abdekl", k=rng.randint(2, 6))).capitalize()
        for _ in range(3000)
    }
    names = sorted(random_names | {"Li", "Lin", "Lind", "O'Neil", "O'Neill"})
    text = (
        "".join(f"Mr. {name} came; " for name in names)
        + "Lindo stayed; "
        + ", ".join(map(str.upper, names))
    )
    (row,) = surrogates.replace_personal_data(documents(spark, [text]), KEY).collect()
    replacements = [row.text[span.start : span.end].upper() for span in row.surrogates]
    assert replacements[: len(names)] == replacements[len(names) :] and len(
        set(replacements)
    ) == len(names)
    assert "Lindo stayed" in row.text
