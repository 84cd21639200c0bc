"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard moves few rows
between the other shards. The table depends only on the shard layout, never on the data.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.expressions import constant

MAX_SLOTS = 2**21


@dataclass(frozen=True)
class ShardLayout:
    """Shard IDs and lookup table size. With at least 100 slots per shard, load imbalance is under 1%."""

    shards: tuple[int, ...] = tuple(range(64))
    slots: int = 65_537

    def __post_init__(self):
        if not self.shards or len(set(self.shards)) < len(self.shards):
            raise ValueError("Name at least one shard, and none twice.")
        if not max(len(self.shards), 2) <= self.slots <= MAX_SLOTS:
            raise ValueError(
                f"The table needs a slot for every shard, and may have {MAX_SLOTS} at most."
            )
        if any(
            self.slots % divisor == 0
            for divisor in range(2, math.isqrt(self.slots) + 1)
        ):
            raise ValueError(
                "The number of slots must be prime, so that every preference order visits them all."
            )

    def preferences(self, shard: int) -> Iterator[int]:
        """Return all slots in the shard's preference order."""
        digest = hashlib.sha256(str(shard).encode()).digest()
        offset = int.from_bytes(digest[:8])
        step = int.from_bytes(digest[8:16]) % (self.slots - 1) + 1
        return ((offset + i * step) % self.slots for i in range(self.slots))

    def owners(self) -> list[int]:
        """Return the shard assigned to each slot."""
        slot_to_shard: dict[int, int] = {}
        round_robin = cycle(
            [(shard, self.preferences(shard)) for shard in sorted(self.shards)]
        )
        for shard, preferred_slots in islice(round_robin, self.slots):
            slot_to_shard[
                next(slot for slot in preferred_slots if slot not in slot_to_shard)
            ] = shard
        return [slot_to_shard[slot] for slot in range(self.slots)]


def build_lookup_table(
    spark: SparkSession, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Build a DataFrame that maps each ``slot`` to its ``shard``."""
    return spark.range(1, numPartitions=1).select(
        F.posexplode(constant(layout.owners(), "int")).alias("slot", "shard")
    )


def assign_shards(
    docs: DataFrame, layout: ShardLayout = ShardLayout(), key: str = "doc_id"
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing the key and broadcast joining the lookup table, with no shuffle.

    Only the key is hashed, cast to a string, so texts may be null, empty or long. Rows with the same key share a shard,
    as do rows with a null key. Empty input returns no rows. Existing ``slot`` and ``shard`` columns are replaced.
    """
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(layout.slots)).cast(
        "int"
    )
    hashed_df = (
        docs.withColumn("slot", slot).drop("shard").select(F.struct("*").alias("row"))
    )
    lookup_df = build_lookup_table(docs.sparkSession, layout)
    return hashed_df.join(
        F.broadcast(lookup_df), F.col("row.slot") == F.col("slot")
    ).select("row.*", "shard")


def gather_shards(
    docs: DataFrame, layout: ShardLayout = ShardLayout(), key: str = "doc_id"
) -> DataFrame:
    """Apply ``assign_shards``, rebalance by shard, and sort each shard by slot for a pseudo-random row order.

    A shard that is too large for one task is split across several partitions.
    """
    return (
        assign_shards(docs, layout, key)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    layout: ShardLayout = ShardLayout(),
    key: str = "doc_id",
) -> None:
    """Write the rows as Parquet to a new directory, partitioned into ``shard=<number>`` subdirectories."""
    gather_shards(docs, layout, key).write.partitionBy("shard").parquet(output_dir)
