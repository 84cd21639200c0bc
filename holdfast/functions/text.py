"""Unicode-aware string expressions. Spark's ``trim`` and ``initcap`` treat only the ASCII space as whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def quoted_name(name: str) -> str:
    """Quote a column name as a Spark identifier, so it can contain any character, including dots and backticks."""
    return f"`{name.replace('`', '``')}`"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def default_if_empty(text: Column, default: Column | str) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return F.when(text != "", text).otherwise(default)


def title_case(text: Column) -> Column:
    """Capitalise each sequence of cased letters: ``open-gym`` becomes ``Open-Gym``, ``HIIT 45`` becomes ``Hiit 45``."""

    def capitalise(token: Column) -> Column:
        first_char = F.substring(token, 1, 1)
        # Lowercase the whole token because a letter's lowercase form can depend on the surrounding letters.
        return F.concat(
            F.upper(first_char),
            F.substr(F.lower(token), F.length(F.lower(first_char)) + 1),
        )

    tokens = F.regexp_extract_all(text, F.lit(f"[{_CASED}]++|[^{_CASED}]++"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the trimmed first and last names with a space. Returns an empty string if both are missing."""
    return F.trim(F.concat_ws(" ", strip(first_name), strip(last_name)))
