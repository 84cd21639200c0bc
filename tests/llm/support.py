"""Small test corpora. All texts, addresses, numbers and keys in these tests are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import create_small_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka ko ku ta to ma mi na no shi su".split(),
    "bb": "ber lich ung sch ver ein zu ach keit pf".split(),
    "cc": "é eau oi que ment tion ou ai çe è".split(),
    "dd": "пра во ли ка ст ор ны ем жи".split(),
}

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "row rows identity key cell ticket size copies rate target slot shard fingerprint leads names number edits gaps "
    "secrets surrogates score lang_pred languages n_items similarity x group n_words kept payload content _lane"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        words = (
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and a single language and source."""
    return create_small_df(
        spark,
        [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_COLUMNS,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, a duplicate row and a duplicate ID."""
    rng = random.Random(5)
    duplicate_row = (5, generate_text(rng, 60), "aa", "web")
    return [
        (1, None, "aa", "web"),
        (2, "", "aa", "web"),
        (3, " \t\n", None, None),
        (4, generate_text(rng, 70_000), "aa", "books"),
        duplicate_row,
        duplicate_row,
        (6, generate_text(rng, 40), None, "web"),
        (6, generate_text(rng, 45), "aa", None),
        (None, generate_text(rng, 50), "aa", "web"),
        (None, None, None, None),
        (7, "😀   \x00 123", "aa", "web"),
    ]


def make_edge_case_documents(spark) -> DataFrame:
    """Create a DataFrame from ``make_edge_case_rows`` with extra columns: colliding names, a dotted name and a map."""
    extras = {name: F.lit(name) for name in (*COLLIDING_COLUMNS, "a.b")} | {
        "tags": F.create_map(F.lit("k"), F.lit(1))
    }
    return create_small_df(spark, make_edge_case_rows(), DOCUMENT_COLUMNS).withColumns(
        extras
    )


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
