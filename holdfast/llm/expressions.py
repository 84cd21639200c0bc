"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# In JVM regexes, whitespace means ASCII space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"\S+"


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_key() -> Column:
    """Build a compact join key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )


def constant(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. In a lambda, Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes, doubling the stride on each pass."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(terms: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(terms), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, terms, scan_step)

    return let(values, scan)


def spans_between(gaps: Column, values: Column) -> Column:
    """Return a (``start``, ``end``, ``value``) span per value, for text that alternates gaps and values, gap first."""
    lengths = F.zip_with(
        F.slice(gaps, 1, F.size(values)),
        values,
        lambda gap, value: F.length(gap) + F.length(value),
    )
    return F.zip_with(
        values,
        running_sums(lengths),
        lambda value, end: F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        ),
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as spans (0-based code points, end exclusive); empty for null text."""
    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0, spans_between(F.split(text, pattern), values)
        ).otherwise(F.array()),
    )
