"""Pipeline that turns raw documents into a sharded training dataset.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns. Every stage handles nulls, empty and long texts, duplicate rows, extra columns with
arbitrary names, and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import decontamination, language, mixing, near_duplicates, sharding
from holdfast.llm.jobs import SOURCE_WEIGHTS, read_table
from holdfast.runtime import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that are mostly in unknown languages.

    Also drops null texts, empty texts and texts with no letters. If no document is labelled, all rows are dropped.
    """
    return language.filter_identified_languages(
        docs, language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimHashConfig(shingle_words=3, max_distance=2)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Repeated documents keep their ID."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``slot`` and ``shard`` columns and co-locate the documents of each shard."""
    return sharding.gather_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to shared storage and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
