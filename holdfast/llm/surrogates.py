"""Pseudonymize personal data with format-preserving surrogates, so the text stays realistic for training.

Each distinct entity's surrogate is derived from a hash under a secret key. Candidates are checked across the whole
corpus and regenerated if they collide with a real value or another entity's surrogate. Mentions of the same entity
therefore stay consistent, and different entities stay distinct. Only built-in Spark functions are used, and only
documents that contain personal data are shuffled.
"""

from __future__ import annotations

import hashlib
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import personal_data
from holdfast.llm.expressions import constant, let, spans_between
from holdfast.llm.person_names import SCRIPTS, Script
from holdfast.operators.joins import skew_aware_join, build_key_prefilter
from holdfast.runtime import materialize

MAX_DRAWS = 16
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def replace_personal_data(
    docs: DataFrame, key: str, max_attempts: int = MAX_DRAWS
) -> DataFrame:
    """Pseudonymize ``text`` and add a ``surrogates`` array with each replacement's ``kind``, ``start`` and ``end``.

    Numbers keep their length, separators, country code and first digit, and card numbers keep their Luhn validity.
    Email addresses keep their format, script and top-level domain. A given name maps to another of the same gender and
    script, and a surname to a synthetic one with the same script and suffix. Capitalization is preserved.

    Texts with no mentions, including null and empty ones, are returned unchanged with an empty array. Long texts are
    processed in full. Duplicate rows are kept and rewritten identically. Other columns are not inspected and may be
    null; an existing ``surrogates`` column is replaced. Empty input returns no rows.
    """
    docs = docs.drop("surrogates")
    has_pii = personal_data.has_personal_data(F.col("text"))
    pii_df = materialize(
        docs.filter(has_pii).select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("number"),
            personal_data.extract_person_names(F.col("text")).alias("names"),
        )
    )
    text = F.col("row.text")
    pattern = personal_data.mention_pattern(F.col("names"))
    mentions_df = pii_df.select(
        "number",
        F.posexplode(F.regexp_extract_all(text, pattern, 0)).alias("place", "mention"),
    )
    edits_df = pii_df.join(
        _build_edits(mentions_df, key, max_attempts), "number"
    ).withColumn("gaps", F.split(text, pattern))

    replacements = F.col("edits.replacement")
    rewritten_text = F.array_join(
        F.zip_with(
            "gaps",
            replacements,
            lambda gap, replacement: F.concat_ws("", gap, replacement),
        ),
        "",
    )
    spans = F.zip_with(
        "edits.kind",
        spans_between(F.col("gaps"), replacements),
        lambda kind, span: F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        ),
    )
    rewritten_df = edits_df.select(
        F.col("row")
        .withField("text", rewritten_text)
        .withField("surrogates", spans)
        .alias("row")
    )
    unchanged_df = docs.filter(~has_pii).withColumn(
        "surrogates", F.array().cast(_SPANS_TYPE)
    )
    return unchanged_df.union(rewritten_df.select("row.*"))


def assign_surrogates(
    entities_df: DataFrame, key: str, max_attempts: int = MAX_DRAWS
) -> DataFrame:
    """Assign each distinct ``kind`` and normalized ``value`` a ``surrogate`` that is unique within its kind.

    If several entities generate the same available surrogate, the smallest value gets it. An entity still unassigned
    after ``max_attempts``, because its format has too few values left, gets a keyed tag such as ``[ip-3f09...]``.
    """
    join_keys = ["kind", "surrogate"]
    # Given names are permuted among themselves, so matching a real one is not a collision.
    reserved_df = entities_df.filter(F.col("kind") != "given_name").select(
        "kind", F.col("value").alias("surrogate")
    )
    pending_df = entities_df.select("kind", "value")
    assigned_dfs = []
    for attempt in range(max_attempts):
        seeded_df = pending_df.withColumn(
            "seed", hmac_sha256(key, F.col("kind"), F.col("value"), F.lit(str(attempt)))
        )
        candidates_df = materialize(
            seeded_df.select(
                "kind", "value", _generate_surrogate(key, attempt).alias("surrogate")
            )
        )
        available_df = candidates_df.join(
            build_key_prefilter(candidates_df.select(*join_keys))(reserved_df),
            join_keys,
            "left_anti",
        )
        assigned_dfs.append(
            materialize(
                available_df.groupBy(*join_keys).agg(F.min("value").alias("value"))
            )
        )
        reserved_df = reserved_df.unionByName(assigned_dfs[-1].select(*join_keys))
        pending_df = candidates_df.join(
            assigned_dfs[-1], ["kind", "value"], "left_anti"
        ).drop("surrogate")
        if assigned_dfs[-1].count() == candidates_df.count():
            return reduce(DataFrame.unionByName, assigned_dfs)
    fallback_tag = F.format_string(
        "[%s-%.32s]", "kind", hmac_sha256(key, F.col("kind"), F.col("value"))
    )
    return reduce(
        DataFrame.unionByName,
        assigned_dfs,
        pending_df.withColumn("surrogate", fallback_tag),
    )


def _build_edits(mentions_df: DataFrame, key: str, max_attempts: int) -> DataFrame:
    """Return the ``edits`` for each document ``number``: the kind and replacement of every mention, in text order."""
    entity = let(
        personal_data.classify_mention(F.col("mention")),
        lambda kind: F.struct(
            kind.alias("kind"),
            personal_data.normalize_mention(F.col("mention"), kind).alias("value"),
        ),
    )
    mentions_df = materialize(mentions_df.withColumn("entity", entity))
    counts_df = materialize(
        mentions_df.groupBy("entity").agg(F.count("*").alias("rows"))
    )
    assigned_df = assign_surrogates(counts_df.select("entity.*"), key, max_attempts)
    lookup_df = assigned_df.select(
        F.struct("kind", "value").alias("entity"), "surrogate"
    )

    replacement = _apply_mention_format(
        F.col("mention"), F.col("entity.kind"), F.col("surrogate")
    )
    edit = F.struct("place", "entity.kind", replacement.alias("replacement"))
    edits_df = skew_aware_join(
        mentions_df, lookup_df, "entity", row_counts=counts_df
    ).select("number", edit.alias("edit"))
    return edits_df.groupBy("number").agg(
        F.sort_array(F.collect_list("edit")).alias("edits")
    )


def hmac_sha256(key: str, *parts: Column) -> Column:
    """Return the hex HMAC-SHA256 of the newline-joined ``parts``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    message = F.concat_ws("\n", *parts).cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )


def _generate_surrogate(key: str, attempt: int) -> Column:
    """Generate a deterministic, normalized surrogate for ``value`` from the row's ``kind`` and ``seed``."""
    kind, value = F.col("kind"), F.col("value")
    randomized_number = F.concat(
        F.left(value, F.lit(1)), _randomize_characters(F.substr(value, F.lit(2)))
    )
    tld = F.regexp_extract(value, r"\.[^.]*$", 0)
    surnames = (
        F.when(
            value.rlike(f"^[{script.letters}]"),
            _surrogate_surname(value, script, attempt),
        )
        for script in SCRIPTS
    )
    return (
        F.when(
            kind == "email",
            F.concat(
                _randomize_characters(F.left(value, F.length(value) - F.length(tld))),
                tld,
            ),
        )
        .when(kind == "ip", _surrogate_ip_address(value))
        .when(
            kind == "card",
            _append_matching_check_digit(
                value, F.left(randomized_number, F.length(value) - 1)
            ),
        )
        .when(kind == "given_name", _surrogate_given_name(value, key))
        .when(
            kind == "surname",
            F.coalesce(*surnames, _surrogate_surname(value, SCRIPTS[0], attempt)),
        )
        .otherwise(randomized_number)
    )


def _random_int(upper_bound: Column, index: Column) -> Column:
    """Return the ``index``-th pseudo-random integer in ``[0, upper_bound)`` for the row's ``seed``."""
    return F.pmod(F.xxhash64("seed", index), upper_bound).cast("int")


def _random_char(alphabet: Column, index: Column) -> Column:
    return F.substr(alphabet, _random_int(F.length(alphabet), index) + 1, F.lit(1))


def _pronounceable_letters(script: Script, index: Column) -> Column:
    """Return consonants at even indices and vowels at odd ones, so generated words are pronounceable."""
    return F.when(index % 2 == 0, script.consonants).otherwise(script.vowels)


def _randomize_characters(value: Column) -> Column:
    """Replace each digit with a random digit and each letter with a random letter from the same script."""

    def randomize_char(char: Column, index: Column) -> Column:
        letters = (
            F.when(
                char.rlike(f"[{script.letters}]"), _pronounceable_letters(script, index)
            )
            for script in SCRIPTS
        )
        alphabet = F.coalesce(
            F.when(char.rlike("[0-9]"), string.digits), *letters, char
        )
        return let(alphabet, lambda choices: _random_char(choices, index))

    return F.array_join(
        F.transform(F.regexp_extract_all(value, F.lit("."), 0), randomize_char), ""
    )


def _surrogate_ip_address(value: Column) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as ``value``."""
    range_starts = constant([0, 10, 100], "int")
    range_sizes = constant([10, 90, 156], "int")
    octets = F.transform(
        F.split(value, r"\."),
        lambda octet, index: (
            range_starts[F.length(octet) - 1]
            + _random_int(range_sizes[F.length(octet) - 1], index)
        ).cast("string"),
    )
    return F.array_join(octets, ".")


def _luhn_sum(digits: Column) -> Column:
    doubled_digit_sums = constant(
        [sum(divmod(2 * digit, 10)) for digit in range(10)], "int"
    )
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: F.when(index % 2 == 0, digit.cast("int")).otherwise(
            doubled_digit_sums[digit.cast("int")]
        ),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _append_matching_check_digit(card_number: Column, payload: Column) -> Column:
    check_digit = F.pmod(
        _luhn_sum(card_number) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _surrogate_given_name(value: Column, key: str) -> Column:
    """Return the next given name of the same gender and script in keyed-hash order, wrapping around at the end."""

    def get_next_name(names: tuple[str, ...]) -> Column:
        name_pool = constant(names, "string")
        hashed_names = F.transform(
            name_pool,
            lambda name: F.struct(
                hmac_sha256(key, name).alias("order"), name.alias("name")
            ),
        )
        next_name = let(
            F.sort_array(hashed_names)["name"],
            lambda ring: ring[F.array_position(ring, value) % len(names)],
        )
        return F.when(F.array_contains(name_pool, value), next_name)

    return F.coalesce(
        *(
            get_next_name(names)
            for script in SCRIPTS
            for names in (script.female, script.male)
        )
    )


def _surrogate_surname(value: Column, script: Script, attempt: int) -> Column:
    """Generate a synthetic stem with the suffix of ``value``. Stems lengthen with retries to avoid running out."""
    stem = F.transform(
        F.sequence(F.lit(0), F.lit(4 + 2 * (attempt // 2))),
        lambda index: _random_char(_pronounceable_letters(script, index), index),
    )
    return F.concat(
        F.array_join(stem, ""),
        F.regexp_extract(value, f"(?:{'|'.join(script.endings)})$", 0),
    )


def _apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's separators, country code and capitalization to the surrogate."""

    def replace_digit(char: Column, index: Column) -> Column:
        remaining_digits = F.regexp_count(F.substr(mention, index + 1), F.lit("[0-9]"))
        should_replace = char.rlike("[0-9]") & (remaining_digits <= F.length(surrogate))
        return F.when(
            should_replace, F.substr(surrogate, -remaining_digits, F.lit(1))
        ).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        should_uppercase = F.substr(mention, index + 1, F.lit(1)).rlike(r"\p{Lu}") & (
            (index == 0) | (kind == "email")
        )
        return F.when(should_uppercase, F.upper(char)).otherwise(char)

    return (
        F.when(surrogate.startswith("["), surrogate)
        .when(
            kind.isin("card", "ssn", "phone"),
            F.array_join(F.transform(F.split(mention, ""), replace_digit), ""),
        )
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(F.array_join(F.transform(F.split(surrogate, ""), match_case), ""))
    )
