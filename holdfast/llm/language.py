"""Language identification for potentially multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood computed from its character n-grams.
Expectation-maximization (EM) estimates each language's share of a document, and a language is only reported if it
improves the log-likelihood by more than a penalty. A uniform background component covers words that fit no known
language.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from holdfast.llm.batches import limit_arrow_batch_size
from holdfast.llm.characters import WORD_SEPARATOR, TokenizedTexts, chunk_texts

UNDETERMINED = "und"
WORD_CATEGORIES = "LM"

_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)
_UNDETERMINED_PREDICTION = {"lang_pred": UNDETERMINED, "score": 0.0, "languages": []}
# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageIdConfig:
    """Settings for the n-gram model and mixture estimation.

    N-grams of 1 to ``max_order`` characters are hashed into ``2 ** hash_bits`` buckets, so ``max_languages`` bounds the
    model size for any corpus. A single word contributes at most ``max_word_evidence`` nats against a language. Each
    additional language must improve the log-likelihood by ``penalty`` nats plus half the log of the word count.
    """

    max_order: int = 4
    hash_bits: int = 17
    max_languages: int = 256
    max_word_evidence: float = 8.0
    penalty: float = 6.0
    tolerance: float = 1e-3
    max_iterations: int = 100


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model that stores a log-likelihood ratio against the uniform model per language and bucket."""

    languages: tuple[str, ...]
    log_odds: np.ndarray
    rule: LanguageIdConfig

    def verdicts(self, texts: list[str]) -> Iterator[dict]:
        """Yield a prediction for each text: the primary language, its share and the full mixture."""
        words = TokenizedTexts.of(texts, WORD_CATEGORIES)
        likelihoods = self._word_likelihoods(words)
        for start, end in pairwise(words.first_word.tolist()):
            yield (
                self._verdict(likelihoods[:, start:end])
                if self.languages and start < end
                else _UNDETERMINED_PREDICTION
            )

    def _word_likelihoods(self, words: TokenizedTexts) -> np.ndarray:
        """Return likelihoods with a row per language (uniform model last) and a column per word, scaled to max 1."""
        scores = np.zeros((len(self.languages) + 1, len(words.starts)))
        if len(words.starts):
            buckets, starts = _ngram_buckets(words, self.rule)
            for row, log_odds in zip(scores, self.log_odds, strict=False):
                # Each character is counted once per n-gram order, so average over the orders.
                row[:] = (
                    np.add.reduceat(log_odds.take(buckets).sum(axis=0), starts)
                    / self.rule.max_order
                )
        return np.exp(
            np.maximum(scores - scores.max(axis=0), -self.rule.max_word_evidence)
        )

    def _verdict(self, likelihoods: np.ndarray) -> dict:
        mixture = select_mixture(likelihoods, self.rule)
        mixture.pop(len(self.languages), None)
        ranked = sorted(mixture, key=lambda index: (-mixture[index], index))
        primary = (
            ranked[0] if ranked else int(np.log(likelihoods[:-1]).sum(axis=1).argmax())
        )
        return {
            "lang_pred": self.languages[primary],
            "score": round(mixture.get(primary, 0.0), 6),
            "languages": [
                {"lang": self.languages[index], "share": round(mixture[index], 6)}
                for index in ranked
            ],
        }


def estimate_shares(
    likelihoods: np.ndarray, rule: LanguageIdConfig
) -> tuple[np.ndarray, float]:
    """Fit the component (row) shares to the words (columns) with EM. Return the shares and their log-likelihood."""
    n_components, n_words = likelihoods.shape
    shares = np.full(n_components, 1 / n_components)
    for _ in range(rule.max_iterations):
        prev_shares = shares
        shares = shares * (likelihoods @ (1 / (shares @ likelihoods))) / n_words
        if np.abs(shares - prev_shares).max() < rule.tolerance:
            break
    return shares, float(np.log(shares @ likelihoods).sum())


def select_mixture(likelihoods: np.ndarray, rule: LanguageIdConfig) -> dict[int, float]:
    """Choose mixture components by greedy forward selection and return them with their shares.

    Starts with the best single component and adds each one whose log-likelihood gain exceeds the penalty, trying them
    in descending order of their share in the full mixture. The full mixture's likelihood is an upper bound for any
    subset, so the search stops immediately for most texts.
    """
    penalty = rule.penalty + math.log(likelihoods.shape[1]) / 2
    single_logliks = np.log(likelihoods).sum(axis=1)
    selected = [int(single_logliks.argmax())]
    shares = np.ones(1)
    best_loglik = single_logliks.max()
    full_shares, upper_bound = estimate_shares(likelihoods, rule)
    for component in np.argsort(-full_shares, kind="stable").tolist():
        if upper_bound - best_loglik <= penalty:
            break
        if component not in selected:
            candidate_shares, loglik = estimate_shares(
                likelihoods[[*selected, component]], rule
            )
            if loglik - best_loglik > penalty:
                selected = [*selected, component]
                shares = candidate_shares
                best_loglik = loglik
    return dict(zip(selected, shares.tolist(), strict=True))


def train_language_model(
    labeled_docs: DataFrame, rule: LanguageIdConfig = LanguageIdConfig()
) -> LanguageModel:
    """Train a model from the n-gram counts of the full ``text`` per ``lang``, with Witten-Bell smoothing.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time. Empty input produces a
    model with no languages. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    limit_arrow_batch_size(labeled_docs.sparkSession)
    examples = labeled_docs.select(F.col("lang").cast("string"), "text").where(
        F.isnotnull("lang")
    )
    if examples.select("lang").distinct().count() > rule.max_languages:
        raise ValueError(
            f"The rows name more than {rule.max_languages} languages; raise max_languages to learn them."
        )
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, rule), "lang string, bucket long, count long"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    profiles = (
        totals.groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "count")).alias("seen"))
        .toArrow()
    )
    profiles = profiles.sort_by("lang")

    n_buckets = 1 << rule.hash_bits
    log_odds = np.empty((len(profiles), n_buckets), np.float32)
    for row, observed in zip(log_odds, profiles["seen"], strict=True):
        counts = np.bincount(
            observed.values.field("bucket"), observed.values.field("count"), n_buckets
        )
        row[:] = np.log(
            (counts * n_buckets + len(observed)) / (counts.sum() + len(observed))
        )
    return LanguageModel(tuple(profiles["lang"].to_pylist()), log_odds, rule)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its share of the words as ``score``, and all detected ``languages`` by descending share.

    Only ``text`` is used, and it is never truncated. If it is null or has no letters, or the model has no languages,
    the result is ``und`` with score 0. Text that fits no known language gets the most likely one, with score 0. Ties go
    to the first language in code point order, and duplicate rows get identical results. Empty input produces no rows.
    Existing columns with these three names are overwritten.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, where known languages together account for more than ``min_share`` of the words."""
    shares = _predict_language(docs, model)["languages"]["share"]
    return docs.where(
        F.aggregate(shares, F.lit(0.0), lambda total, share: total + share) > min_share
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [pred for chunk in chunk_texts(texts) for pred in model.verdicts(chunk)],
            _PREDICTION_TYPE,
        )

    return identify(F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))


def _ngram_buckets(
    words: TokenizedTexts, rule: LanguageIdConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams ending at each word character or trailing separator into buckets, with one row per order.

    An n-gram never extends past the separator before its word. Also returns each word's starting column index.
    """
    keep_mask = words.codes != WORD_SEPARATOR
    keep_mask[words.ends] = True
    codes = words.codes[keep_mask]
    lengths = words.ends - words.starts + 1
    starts = np.cumsum(lengths) - lengths

    buckets = np.empty((rule.max_order, len(codes)), np.intp)
    context = np.zeros(len(codes), np.uint32)
    for row in buckets:
        hashes = (context + codes) * _HASH_MULTIPLIER
        row[:] = hashes >> (32 - rule.hash_bits)
        context[1:] = hashes[:-1] ^ (hashes[:-1] >> 15)
        context[starts] = _HASH_MULTIPLIER
    return buckets, starts


def _count_ngrams(
    rule: LanguageIdConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_buckets = 1 << rule.hash_bits
    totals = defaultdict(lambda: np.zeros(n_buckets, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in chunk_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                buckets, _ = _ngram_buckets(
                    TokenizedTexts.of(chunk, WORD_CATEGORIES), rule
                )
                totals[language.as_py()] += np.bincount(
                    buckets.ravel(), minlength=n_buckets
                )
    for language, counts in totals.items():
        observed = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "bucket": observed,
                "count": counts[observed],
            }
        )
