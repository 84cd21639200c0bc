"""Secret detection in text using known patterns and Shannon entropy.

A candidate is a run of characters from one class, such as hex or base64. Its entropy is computed over a sliding
window with incrementally updated character counts, so a key is detected even inside a longer, low-entropy string.
Everything runs as built-in Spark functions, row by row, without a shuffle.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.expressions import constant, find_all, let


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. The full match is reported if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule. A run of ``alphabet`` is flagged if any ``window`` reaches ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# About 90% of random windows in each class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.05),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.55),
    CharacterClass("entropy_lower36", string.ascii_lowercase + string.digits, 20, 3.6),
    CharacterClass("entropy_upper36", string.ascii_uppercase + string.digits, 20, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

# High-entropy false positives: UUIDs, integrity hashes, placeholders, alphabets, and identifiers or paths made of
# words and numbers. Single-case letter runs that fill a whole window still go through the entropy check.
ALLOWLIST_PATTERNS = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|sample|dummy|placeholder|changeme|redacted",
    r"(?i)abcdefgh|01234567|12345678|qwertyui",
    r"^(?:(?:[A-Z]{0,19}+(?:[A-Z]?[a-z]{2,19}+(?![a-z]))*+|[a-z])[0-9]*+(?:[+/_-]|$))++$",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. Candidates containing a match for an ``allowed`` pattern skip the entropy check."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a string of at least ``window`` characters.

    The entropy is ``log2(window) - log_sum / window``, where ``log_sum`` (the ``clumping`` state field) sums
    ``c * log2(c)`` over the character counts. Only the terms for the entering and leaving characters change between
    windows. Spark copies the counts at every step, so they are packed as bit fields into a few 64-bit words.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    term_deltas = constant(
        [terms[count + 1] - terms[count] for count in range(window)], "double"
    )
    field_bits = window.bit_length()
    slots = [divmod(symbol, 63 // field_bits) for symbol in range(len(alphabet))]
    bit_offsets = constant(
        [64 * word + field_bits * field for word, field in slots], "int"
    )
    entering = F.transform(
        F.split(candidate, ""),
        lambda char: bit_offsets[F.instr(F.lit(alphabet), char) - 1],
    )

    def zip_with_leaving(offsets: Column) -> Column:
        leaving = F.slice(
            F.concat(F.array_repeat(F.lit(-1), window), offsets), 1, F.size(offsets)
        )
        return F.arrays_zip(offsets, leaving).cast("array<struct<new: int, old: int>>")

    def get_increment(word: Column, offset: Column) -> Column:
        increment = F.call_function("shiftleft", F.lit(1).cast("long"), offset % 64)
        return F.when(word == F.shiftright(offset, 6), increment).otherwise(0)

    def slide_window(state: Column, step: Column) -> Column:
        new = step["new"]
        old = step["old"]
        counts = state["counts"]

        def count_at(offset: Column) -> Column:
            return F.call_function(
                "shiftright", counts[F.shiftright(offset, 6)], offset % 64
            ).bitwiseAND(2**field_bits - 1)

        leaving_delta = F.when(old >= 0, term_deltas[count_at(old) - 1]).otherwise(0.0)
        log_sum = state["clumping"] + F.when(
            new != old, term_deltas[count_at(new)] - leaving_delta
        ).otherwise(0.0)
        updated_counts = F.transform(
            counts,
            lambda packed, word: packed
            - get_increment(word, old)
            + get_increment(word, new),
        )
        # Until a character leaves, the first window is still filling up.
        min_log_sum = F.when(old >= 0, F.least(state["least"], log_sum)).otherwise(
            log_sum
        )
        return F.struct(
            updated_counts.alias("counts"),
            log_sum.alias("clumping"),
            min_log_sum.alias("least"),
        )

    steps = let(entering, zip_with_leaving)
    zero_counts = F.array_repeat(F.lit(0).cast("long"), slots[-1][0] + 1)
    initial_state = F.struct(
        zero_counts.alias("counts"),
        F.lit(0.0).alias("clumping"),
        F.lit(0.0).alias("least"),
    )
    return F.round(
        math.log2(window)
        - F.aggregate(steps, initial_state, slide_window)["least"] / window,
        6,
    )


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return an array of ``kind``, ``start``, ``end`` and ``entropy`` structs, sorted by start and then by rule.

    ``entropy`` is null for pattern matches. Offsets are zero-based code points, end exclusive. Spans of the same kind
    never overlap, but spans of different kinds may. A span flagged by several classes is reported under the first.
    """
    classes = enumerate(rules.classes, len(rules.shapes))
    spans_by_rule = [
        *(_pattern_spans(text, rule, rank) for rank, rule in enumerate(rules.shapes)),
        *(
            _entropy_spans(text, char_class, rules.allowed, rank)
            for rank, char_class in classes
        ),
    ]

    def deduplicate(spans: Column) -> Column:
        def is_first_occurrence(span: Column, i: Column) -> Column:
            def is_distinct_from(previous: Column) -> Column:
                offsets_differ = (previous["start"] != span["start"]) | (
                    previous["end"] != span["end"]
                )
                return F.isnull(previous["entropy"]) | offsets_differ

            # At most one span per class starts at a given offset, which bounds the lookback.
            lags = F.sequence(F.lit(1), F.lit(max(len(rules.classes) - 1, 1)))
            return F.forall(lags, lambda lag: is_distinct_from(F.get(spans, i - lag)))

        return F.filter(spans, is_first_occurrence)

    return F.transform(
        let(F.sort_array(F.concat(*spans_by_rule)), deduplicate),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "entropy"))
        ),
    )


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add a ``secrets`` column with each text's ``secret_spans``, replacing any existing column of that name.

    Null and empty texts yield an empty array. Long texts are not truncated. Rows are scanned independently, so
    duplicate rows get identical spans and nulls in other columns have no effect. Empty input returns no rows.
    """
    return docs.withColumn("secrets", secret_spans(F.col("text"), rules))


def _span(match: Column, rank: int, kind: str, entropy: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )


def _pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(find_all(text, rule.pattern), meets_min_length)
    return F.transform(
        matches, lambda match: _span(match, rank, rule.kind, F.lit(None))
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, allowlist: tuple[str, ...], rank: int
) -> Column:
    def score_match(match: Column) -> Column:
        entropy = peak_entropy(match["value"], char_class.alphabet, char_class.window)
        return _span(match, rank, char_class.kind, entropy)

    candidates = find_all(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    if allowlist:
        allowlist_pattern = "|".join(f"(?:{pattern})" for pattern in allowlist)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allowlist_pattern)
        )
    return F.filter(
        F.transform(candidates, score_match),
        lambda span: span["entropy"] >= char_class.min_entropy,
    )
