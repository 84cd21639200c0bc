"""PII detection in text using only built-in Spark functions.

Addresses and numbers are matched by regex. A person's name is detected from a title or a known given name followed by
a capitalised word. Any earlier or later occurrence of that name's words in the same text is also a mention.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.expressions import let
from holdfast.llm.person_names import SCRIPTS

GIVEN_NAMES = tuple(name for script in SCRIPTS for name in script.female + script.male)

_LETTERS = "".join(script.letters for script in SCRIPTS)
_START = f"(?<![{_LETTERS}0-9])"
_END = f"(?![{_LETTERS}0-9])"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

_DOMAIN_PATTERN = rf"(?:[{_LETTERS}0-9-]{{1,63}}+\.){{1,8}}[{_LETTERS}]{{2,24}}"
_EMAIL_PATTERN = rf"[{_LETTERS}0-9][{_LETTERS}0-9._%+-]{{0,127}}+@{_DOMAIN_PATTERN}"
_NUMERIC_PII_PATTERNS = {
    "ip": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "card": r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
}
PII_PATTERNS = {"email": _EMAIL_PATTERN, **_NUMERIC_PII_PATTERNS}


def _alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex alternation of the words, grouped by first letter to reduce backtracking."""
    by_initial = groupby(sorted(words), itemgetter(0))
    return "|".join(
        f"{initial}(?:{'|'.join(word[1:] for word in group)})"
        for initial, group in by_initial
    )


_GIVEN_NAME_PATTERN = _alternation_pattern(
    variant for name in GIVEN_NAMES for variant in (name.capitalize(), name.upper())
)
_TITLE_PATTERN = rf"(?:{_alternation_pattern(title.capitalize() for script in SCRIPTS for title in script.titles)})\.? "
_NAME_WORD_PATTERN = rf"(?=\p{{Lu}})(?:[OD]['’])?[{_LETTERS}]{{2,40}}+(?:-(?=\p{{Lu}})[{_LETTERS}]{{2,40}}+)?"
# Start with a lookahead on the first character, because it is cheap and rejects most positions.
_PERSON_MENTION_PATTERN = (
    rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLE_PATTERN}){{1,3}}+{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})?"
    rf"|(?:(?:{_GIVEN_NAME_PATTERN}) ){{1,3}}(?:\p{{Lu}}\. )?{_NAME_WORD_PATTERN}){_END}"
)
_NUMBER_MENTION_PATTERN = (
    f"(?=[+(0-9]){_START}(?:{'|'.join(_NUMERIC_PII_PATTERNS.values())}){_END}"
)
_EMAIL_MENTION_PATTERN = f"{_START}{_EMAIL_PATTERN}{_END}"


def has_personal_data(text: Column) -> Column:
    """Return whether the text contains any PII mention, or false if it is null."""
    has_match = (
        (text.contains("@") & text.rlike(_EMAIL_MENTION_PATTERN))
        | text.rlike(_NUMBER_MENTION_PATTERN)
        | text.rlike(_PERSON_MENTION_PATTERN)
    )
    return F.coalesce(has_match, F.lit(False))


def extract_person_names(text: Column) -> Column:
    """Extract the distinct given names and surnames of the people detected in the text."""
    mentions = F.array_join(
        F.regexp_extract_all(text, F.lit(_PERSON_MENTION_PATTERN), 0), " "
    )
    names = F.regexp_extract_all(
        F.regexp_replace(mentions, f"{_START}{_TITLE_PATTERN}", ""),
        F.lit(f"[{_LETTERS}'’]{{2,}}"),
        0,
    )
    return F.array_distinct(names)


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches all PII mentions in a text, given the ``names`` extracted from it."""
    variants = F.array_union(names, F.transform(names, lambda name: F.upper(name)))
    name_pattern = F.concat(
        F.lit(rf"(?=\p{{Lu}}){_START}(?:"),
        _name_alternation_pattern(variants),
        F.lit(f"){_END}"),
    )
    return F.concat_ws(
        "|",
        F.lit(_EMAIL_MENTION_PATTERN),
        F.lit(_NUMBER_MENTION_PATTERN),
        F.when(F.size(names) > 0, name_pattern),
    )


def _name_alternation_pattern(names: Column) -> Column:
    """Build a regex alternation grouped by two-letter prefix, so matching stays fast with thousands of names."""

    def build_branches(sorted_names: Column) -> Column:
        def build_branch(name: Column, i: Column) -> Column:
            prefix = F.substring(name, 1, 2)
            separator = F.when(
                F.get(sorted_names, i - 1).startswith(prefix), "|"
            ).otherwise(F.format_string(")|%s(?:", prefix))
            return F.concat(separator, F.substr(name, F.lit(3)))

        return F.array_join(F.transform(sorted_names, build_branch), "")

    # Each prefix group starts by closing the previous one, so strip the leading ")|" from the first.
    return F.concat(
        F.substr(let(F.sort_array(names), build_branches), F.lit(3)), F.lit(")")
    )


def classify_mention(mention: Column) -> Column:
    """Classify a mention as a ``PII_PATTERNS`` key, ``given_name`` or ``surname``."""
    pattern_kinds = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PII_PATTERNS.items()
    )
    return F.coalesce(
        *pattern_kinds,
        F.when(F.lower(mention).isin(*GIVEN_NAMES), "given_name"),
        F.lit("surname"),
    )


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form: digits without the country code for cards, SSNs and phones, otherwise lowercase."""
    digits = F.regexp_replace(mention, r"^\+(?:\d{1,3}(?=\D)|\d)|\D", "")
    return F.when(kind.isin("card", "ssn", "phone"), digits).otherwise(F.lower(mention))
