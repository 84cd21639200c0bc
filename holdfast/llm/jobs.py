"""Jobs that run each corpus operator on a data directory's full ``documents``, ``pages`` and ``benchmark`` tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    sharding,
    surrogates,
    warc,
)
from holdfast.runtime import new_scratch_path

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
SURROGATE_KEY_SETTING = "spark.holdfast.surrogate.secret"
DEMO_SURROGATE_KEY = "for trial runs only"

# DuckDB query that computes the expected output of ``warc_round_trip`` directly from the pages table.
ARCHIVED_RECORDS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', largest, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest FROM pages)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, archive: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC bundles, read them back, and return the metadata of each record read."""
    archive = archive or new_scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive)
    return warc.read_archive(spark, archive).select(
        warc.to_page_id(F.col("record_id")).alias("page_id"),
        F.coalesce(F.length("payload"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "stated_digest").alias("payload_digest"),
        "record_type",
        warc.to_page_id(F.col("refers_to")).alias("refers_to"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each document using fixed quality rules and its outlier distance within its language and source."""
    screened = quality.screen(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return screened.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document for a mix of 150% of the corpus. Source weights cycle through 5, 2, 1."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the secret key from the session config."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so surrogates are drawn under a key that is no secret.",
            SURROGATE_KEY_SETTING,
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = surrogates.replace_personal_data(docs, key or DEMO_SURROGATE_KEY)
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("surrogates").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("surrogates.kind")), ",").alias(
            "kinds"
        ),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on 75% of the documents and predict the languages of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~F.col("held_out")))
    )
    shares = F.transform(
        "languages",
        lambda entry: F.concat_ws(":", entry["lang"], F.round(entry["share"], 3)),
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.array_join(shares, ",").alias("mixture"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes. ``score`` is the maximum template containment."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


JOBS = (
    warc_round_trip,
    quality_outliers,
    benchmark_contamination,
    simhash_groups,
    shard_placement,
    secret_findings,
    balanced_mix,
    surrogate_texts,
    language_mixtures,
    license_findings,
)
