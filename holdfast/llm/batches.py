"""Arrow batch size configuration for transferring text from the JVM to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit unless the session already has one. This does not affect results.

    By default a batch of texts can reach tens of megabytes, and the JVM and each worker hold several in memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
