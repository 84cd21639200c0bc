from collections import Counter

import pytest
import xxhash

from holdfast.llm import sharding
from holdfast.llm.sharding import ShardLayout
from tests.llm.support import documents, make_edge_case_documents, get_physical_plan


def test_slots_are_assigned_round_robin_by_shard_preference():
    layout = ShardLayout(shards=(7, 2, 4), slots=13)
    preferences = {shard: list(layout.preferences(shard)) for shard in layout.shards}
    expected = [None] * 13
    for turn in range(13):
        shard = sorted(preferences)[turn % 3]
        expected[
            min(
                (slot for slot in range(13) if expected[slot] is None),
                key=preferences[shard].index,
            )
        ] = shard
    assert all(sorted(order) == list(range(13)) for order in preferences.values())
    assert layout.owners() == expected


def test_slots_are_balanced_and_shard_removal_reassigns_few_others():
    before = ShardLayout().owners()
    after = ShardLayout(shards=tuple(range(1, 64))).owners()
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(
        old not in (0, new) for old, new in zip(before, after, strict=True)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "wrong", [{"slots": 65_536}, {"slots": 61}, {"shards": ()}, {"shards": (1, 1)}]
)
def test_rejects_invalid_layouts(wrong):
    with pytest.raises(ValueError):
        ShardLayout(**wrong)


def test_assigns_shards_with_broadcast_join_and_no_shuffle(spark):
    sharded_df = sharding.assign_shards(documents(spark, ["text"] * 500))
    slot_to_shard = ShardLayout().owners()
    for row in sharded_df.collect():
        slot = (
            int.from_bytes(
                xxhash.xxh64_digest(str(row.doc_id).encode(), 42), signed=True
            )
            % 65_537
        )
        assert (row.slot, row.shard) == (slot, slot_to_shard[slot])
    assert sharded_df.count() == 500
    assert "BroadcastHashJoin" in get_physical_plan(
        sharded_df
    ) and "partitioning" not in get_physical_plan(sharded_df)


def test_writes_all_edge_case_rows_and_colocates_equal_ids(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    sharding.write_shards(
        docs, str(tmp_path / "shards"), ShardLayout(shards=(0, 1, 2), slots=307)
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.count() == docs.count() and sorted(written_df.columns) == sorted(
        docs.columns
    )
    assert (
        written_df.select("doc_id", "shard").distinct().count()
        == docs.select("doc_id").distinct().count()
    )
    assert {row.shard for row in written_df.collect()} <= {
        0,
        1,
        2,
    } and written_df.first().row == "row"


def test_empty_input_returns_no_rows(spark):
    assert sharding.gather_shards(documents(spark, [])).count() == 0
