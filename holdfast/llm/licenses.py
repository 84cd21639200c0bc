"""License notice detection using an exact set-similarity join of text blocks and templates (Xiao et al., 2008).

Tokens are word bigrams, so matching respects word order but ignores line wrapping and comment markers. A block
matches a template if it contains a given fraction of the template's tokens. With both token sets sorted by ascending
corpus frequency, three filters prune most candidate pairs without false negatives:

- prefix: a block must contain one of the template's rarest tokens, or it cannot reach the minimum overlap;
- length: its token count must be at least the minimum overlap;
- position: enough tokens must follow the shared token on both sides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import compress, count, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from holdfast.llm.batches import limit_arrow_batch_size
from holdfast.llm.expressions import constant
from holdfast.llm.license_texts import PHRASES, TEMPLATES, LicenseTemplate
from holdfast.operators.joins import broadcast_if_small
from holdfast.runtime import materialize, create_small_df

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()})),
        "blocks": pa.list_(
            pa.struct({"word": pa.int64(), "tokens": pa.list_(pa.int32())})
        ),
    }
)


@dataclass(frozen=True)
class LicenseRules:
    """Templates and phrases to detect, and the minimum fraction of a template's tokens that a block must contain.

    Blocks overlap by half and are four times as long as the longest template, so a notice fits entirely in some block
    even if insertions have doubled its length.
    """

    templates: tuple[LicenseTemplate, ...] = TEMPLATES
    phrases: tuple[tuple[str, str], ...] = PHRASES
    min_containment: float = 0.8


def tokenize(content: bytes) -> list[bytes]:
    """Split the content into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return content.translate(_WORD_BYTES).split()


def scan_licenses(docs: DataFrame, rules: LicenseRules = LicenseRules()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases``, ``notices`` and ``labels`` for each input row.

    ``phrases`` lists each phrase match with its zero-based ``word`` offset and ``label``. ``notices`` lists each block
    (by starting ``word``) and ``template`` pair that meets the threshold, with its ``containment``. ``labels`` holds
    the sorted, distinct labels of the phrases and of the best notices per block and family, including ties.

    Null and empty texts yield zero words and empty arrays. Long texts are not truncated. Duplicate rows and rows with
    null ids are preserved. Empty input returns no rows. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scanner = _LicenseScanner(rules)
    scanned = docs.select("doc_id", scanner.of(F.col("text")).alias("read"))
    scan_results = materialize(
        scanned.select("doc_id", F.monotonically_increasing_id().alias("row"), "read.*")
    )

    matches = _containment_join(
        scan_results.select("row", F.inline("blocks")), scanner, rules
    )
    notice = F.struct("word", "template", "label", "containment")
    per_family = matches.groupBy("row", "word", "family").agg(
        F.collect_set(notice).alias("notices"), F.max("containment").alias("best")
    )
    best_labels = F.filter(
        "notices", lambda match: match["containment"] == F.col("best")
    )["label"]
    per_row = per_family.groupBy("row").agg(
        F.sort_array(F.flatten(F.collect_list("notices"))).alias("notices"),
        F.flatten(F.collect_set(best_labels)).alias("closest"),
    )
    labels = F.array_union(F.col("phrases.label"), F.coalesce("closest", F.array()))
    return scan_results.join(
        broadcast_if_small(materialize(per_row)), "row", "left"
    ).select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("notices", F.array()).alias("notices"),
        F.sort_array(labels).alias("labels"),
    )


def _containment_join(
    blocks: DataFrame, scanner: _LicenseScanner, rules: LicenseRules
) -> DataFrame:
    """Join each block to the templates it contains, returning one row per shared prefix token.

    The collected token counts and the broadcast index are bounded by the total size of the templates.
    """
    frequency = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rarest_first = sorted(
        scanner.vocabulary.values(), key=lambda token: frequency.get(token, 0)
    )
    rank = {token: pos for pos, token in enumerate(rarest_first)}

    prefixes = []
    for template_id, (template, tokens) in enumerate(
        zip(rules.templates, scanner.template_tokens, strict=True)
    ):
        token_ranks = sorted(rank[token] for token in tokens)
        min_overlap = max(
            math.ceil(round(rules.min_containment * len(token_ranks), 9)), 1
        )
        metadata = (
            template_id,
            template.label,
            template.family,
            token_ranks,
            min_overlap,
        )
        prefixes += [
            (token, i, *metadata)
            for i, token in enumerate(token_ranks[: len(token_ranks) - min_overlap + 1])
        ]
    schema = "token int, template_at int, template int, label string, family string, wanted array<int>, needed int"
    index = create_small_df(blocks.sparkSession, prefixes, schema)
    min_size = min((min_overlap for *_, min_overlap in prefixes), default=1)

    rank_lookup = constant([rank[token] for token in range(len(rank))], "int")
    ranked = blocks.where(F.size("tokens") >= min_size).select(
        "row",
        "word",
        F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])).alias(
            "held"
        ),
    )
    probes = ranked.select(
        "*",
        F.posexplode(F.slice("held", 1, F.size("held") - min_size + 1)).alias(
            "at", "token"
        ),
    )
    length_filter = F.size("held") >= F.col("needed")
    position_filter = F.least(
        F.size("held") - F.col("at"), F.size("wanted") - F.col("template_at")
    ) >= F.col("needed")
    overlap = F.size(F.array_intersect("held", "wanted"))
    candidates = probes.join(F.broadcast(index), "token").where(
        length_filter & position_filter
    )
    verified = candidates.where(overlap >= F.col("needed")).withColumn(
        "containment", overlap / F.size("wanted")
    )
    return verified.select("row", "word", "template", "label", "family", "containment")


class _LicenseScanner:
    """Extracts phrase matches and each block's template tokens. Other tokens cannot contribute to a match."""

    def __init__(self, rules: LicenseRules):
        template_words = [
            tokenize(template.text.encode()) for template in rules.templates
        ]
        if any(len(words) < 2 for words in template_words):
            raise ValueError("A template needs at least two words.")
        bigrams = sorted(
            {bigram for words in template_words for bigram in pairwise(words)}
        )
        self.vocabulary = {bigram: token for token, bigram in enumerate(bigrams)}
        self.template_tokens = [
            {self.vocabulary[bigram] for bigram in pairwise(words)}
            for words in template_words
        ]
        self._stride = 2 * max(map(len, template_words), default=1)
        self._phrases = defaultdict(list)
        for phrase, label in rules.phrases:
            words = tokenize(phrase.encode())
            self._phrases[words[0]].append((words, label))

    def of(self, text: Column) -> Column:
        @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
        def scan_batch(texts: pa.Array) -> pa.Array:
            tokenized = (tokenize(content.as_py() or b"") for content in texts)
            return pa.array(
                [
                    (len(words), self._places(words), self._blocks(words))
                    for words in tokenized
                ],
                _SCAN_RESULT_TYPE,
            )

        return scan_batch(text.cast("binary"))

    def _places(self, words: list[bytes]) -> list[tuple[int, str]]:
        return [
            (start, label)
            for start in compress(count(), map(self._phrases.__contains__, words))
            for phrase, label in self._phrases[words[start]]
            if words[start : start + len(phrase)] == phrase
        ]

    def _blocks(self, words: list[bytes]) -> list[tuple[int, list[int]]]:
        blocks = defaultdict(set)
        for start in compress(
            count(), map(self.vocabulary.__contains__, pairwise(words))
        ):
            aligned_start = start - start % self._stride
            for block_start in (max(aligned_start - self._stride, 0), aligned_start):
                blocks[block_start].add(self.vocabulary[words[start], words[start + 1]])
        return [(block_start, sorted(tokens)) for block_start, tokens in blocks.items()]
