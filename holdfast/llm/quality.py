"""Quality filtering: two fixed rules, followed by robust outlier detection per language and source.

Distributions differ between sources, so outlier detection sets no per-statistic thresholds. A document is rejected
when it is a multivariate outlier within its group. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.covariance import (
    MCDConfig,
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from holdfast.llm.expressions import WORD_PATTERN, let
from holdfast.operators.joins import skew_aware_join
from holdfast.runtime import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_non_letters",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and for outlier detection.

    ``level`` is the fraction of documents that would be kept if the statistics were normally distributed. A source
    with fewer than ``min_group`` documents in a language falls back to the pooled estimate for that language.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    level: float = 0.999
    min_group: int = 35
    concentration: MCDConfig = MCDConfig()


def text_statistics(
    text: Column, repeat_window: int = QualityRules.repeat_window
) -> Column:
    """Return a struct of the counts in ``STATISTICS``, all 0 for a null text. Words are split on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by any repeated n-gram of ``repeat_window`` words.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
            ),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        }
        return F.struct(*(counts[name].cast("long").alias(name) for name in STATISTICS))

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_counts)


def screen(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``distance`` and the ``kept`` flag for each input row.

    A minimum covariance determinant (MCD) estimate is fitted per language and source on the documents that pass the
    fixed rules. ``distance`` is a document's Mahalanobis distance under that estimate.

    Null and empty texts fail the fixed rules and get a null distance. A null language or source forms its own group.
    If a whole language is below ``min_group``, its passing documents are kept with a null distance. Duplicate rows are
    all counted, and identical statistics within a group give identical results. Long texts are not truncated. Empty
    input returns no rows. Other columns are ignored.
    """
    statistics = text_statistics(F.col("text"), rules.repeat_window)
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    doc_stats = materialize(
        docs.select("doc_id", "lang", "source", F.inline(F.array(statistics)))
    )
    features = _normalized_features()
    scored = doc_stats.withColumns(
        {"base_failed": base_failed, "x": F.array(*features)}
    )

    source_key = _group_key(whole_language=False)
    language_key = _group_key(whole_language=True)
    points = scored.filter(~F.col("base_failed")).select(
        F.explode(F.array(source_key, language_key)).alias("group"), "x"
    )
    estimates = fit_robust_covariance(points, len(features), rules.concentration)
    valid_estimates = estimates.filter(F.col("rows") >= rules.min_group).select(
        "group", "centre", "precision"
    )

    for name, group_key in (("from_own", source_key), ("from_pooled", language_key)):
        distance = F.when(
            F.isnotnull("centre") & ~F.col("base_failed"),
            squared_mahalanobis_distance(len(features)),
        )
        joined = skew_aware_join(
            scored.withColumn("group", group_key), valid_estimates, "group", "left"
        )
        scored = joined.withColumn(name, distance).drop("centre", "precision")

    squared_distance = F.coalesce("from_own", "from_pooled")
    is_inlier = F.coalesce(
        squared_distance <= chi_square_quantile(rules.level, len(features)), F.lit(True)
    )
    return scored.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        F.round(F.sqrt(squared_distance), 6).alias("distance"),
        (~F.col("base_failed") & is_inlier).alias("kept"),
    )


def _group_key(whole_language: bool) -> Column:
    source = F.when(F.lit(not whole_language), F.col("source"))
    return F.struct(
        "lang", source.alias("source"), F.lit(whole_language).alias("whole_language")
    )


def _normalized_features() -> list[Column]:
    """Return approximately normal features, using a log transform for sizes and arcsine square root for proportions.

    Each feature is scaled by its noise floor: a difference that is insignificant even in a low-variance source.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    def arcsine_sqrt(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(ratio(numerator, denominator)))

    return [
        F.log1p("n_words") / 0.5,
        F.log1p(ratio("word_chars", "n_words")) / 0.05,
        arcsine_sqrt("n_symbols", "word_chars") / 0.05,
        arcsine_sqrt("n_capitals", "word_chars") / 0.05,
        arcsine_sqrt("n_non_letters", "word_chars") / 0.1,
        arcsine_sqrt("n_dup_lines", "n_words") / 0.05,
        arcsine_sqrt("n_repeat_words", "n_words") / 0.15,
    ]


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, ngram_size)

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    # Fast path: most texts have no repeated n-grams, which distinct hashes prove without sorting the n-grams.
    hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(ngram_at(start)))
    )
    ngrams = F.transform(
        starts,
        lambda pos: F.struct(
            F.concat_ws(" ", ngram_at(pos)).alias("text"), pos.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(F.size(hashes) == F.size(words) - ngram_size + 1, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_repeated_starts), count_covered_words)
        )
    )
