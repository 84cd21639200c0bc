"""Map free-form plan names to four plan classes."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.text import SPACE

STAFF = "Coach/Staff"
UNLIMITED = "Unlimited"
LIMITED = "Limited"
OTHER = "Other"

# Terms for the standard rules: exact staff plan names, substrings that mark a limited plan, and quota units.
STAFF_PLAN_NAMES = ("coach", "staff", "vip staff")
LIMITED_PLAN_MARKERS = ("/month", "classes / month", "5x", "6x", "8x", "12x")
QUOTA_UNITS = ("x",)

# Terms for the keyword rules, which match staff keywords anywhere in the name and support more quota units.
STAFF_KEYWORDS = ("coach", "staff", "owner", "comp")
KEYWORD_QUOTA_UNITS = (
    "x",
    "visit",
    "visits",
    "class",
    "classes",
    "session",
    "sessions",
)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def _alternation_pattern(terms: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, terms))})"


def _quota_pattern(units: Iterable[str]) -> str:
    """Build a regex that matches a number and unit between word boundaries, such as ``3 x``."""
    return rf"(?<!{_WORD_CHARACTER})\p{{Nd}}++{SPACE}*+{_alternation_pattern(units)}(?!{_WORD_CHARACTER})"


def classify_plan(plan: Column) -> Column:
    """Classify a plan name by the standard rules, ignoring case and surrounding whitespace. Null maps to ``Other``."""
    name = F.lower(plan)
    return (
        F.when(
            name.rlike(
                rf"\A{SPACE}*+{_alternation_pattern(STAFF_PLAN_NAMES)}{SPACE}*+\z"
            ),
            STAFF,
        )
        .when(
            name.contains("unlimited")
            | (name.contains("vip") & ~name.contains("coach")),
            UNLIMITED,
        )
        .when(
            name.rlike(
                f"{_alternation_pattern(LIMITED_PLAN_MARKERS)}|{_quota_pattern(QUOTA_UNITS)}"
            ),
            LIMITED,
        )
        .otherwise(OTHER)
    )


def classify_plan_by_keywords(plan: Column) -> Column:
    """Classify a plan name by the keyword rules, as a cross-check for ``classify_plan``."""
    name = F.lower(plan)
    return (
        F.when(name.rlike(_alternation_pattern(STAFF_KEYWORDS)), STAFF)
        .when(name.contains("unlimited"), UNLIMITED)
        .when(name.rlike(_quota_pattern(KEYWORD_QUOTA_UNITS)), LIMITED)
        .otherwise(OTHER)
    )


def is_staff(plan_norm: Column) -> Column:
    """Check whether a plan class is the staff class, ignoring case. Returns false for null."""
    return F.lower(plan_norm).eqNullSafe(STAFF.lower())
