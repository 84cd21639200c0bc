import pytest

from holdfast.operators import joins


@pytest.fixture(autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force every size-aware join to use the large-table (non-broadcast) strategy, with hot keys salted."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 3)
