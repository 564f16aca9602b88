"""Shard assignment using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load
Balancer" (2016). Slot counts of equally weighted shards differ by at most one, and adding or
removing a shard remaps little more than that shard's share of the keys.
"""

from collections.abc import Iterable, Mapping
from math import isqrt

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.llm.frames import nested_literal, unpack_row, pack_row

DEFAULT_SLOTS = 65_537
# The table is broadcast, so its size is capped. This many slots balance 10,000 shards to within 1%.
MAX_SLOTS = 1_048_583


def build_lookup_table(
    shards: Iterable[str] | Mapping[str, float], slots: int = DEFAULT_SLOTS
) -> list[str]:
    """Build the Maglev lookup table that maps each slot to a shard.

    Each shard's name is hashed to a permutation of the slots. Shards are visited round-robin, and
    each is assigned the next free slot in its permutation. If `shards` maps names to weights,
    lower-weight shards skip some rounds.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or not all(weight > 0 for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and all weights must be positive"
        )
    if not len(weights) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"slots must be a prime from the number of shards up to {MAX_SLOTS}"
        )

    names = sorted(weights)
    max_weight = max(weights.values())
    next_slot = {
        name: xxhash.xxh64_intdigest(name.encode(), 0) % slots for name in names
    }
    # The table size is prime, so every stride visits all slots.
    strides = {
        name: xxhash.xxh64_intdigest(name.encode(), 1) % (slots - 1) + 1
        for name in names
    }
    credit = dict.fromkeys(names, 0)
    slot_to_shard: dict[int, str] = {}
    while len(slot_to_shard) < slots:
        for name in names:
            credit[name] += weights[name]
            if credit[name] >= max_weight and len(slot_to_shard) < slots:
                credit[name] -= max_weight
                while next_slot[name] in slot_to_shard:
                    next_slot[name] = (next_slot[name] + strides[name]) % slots
                slot_to_shard[next_slot[name]] = name
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame, lookup_table: list[str], key: str = "doc_id"
) -> DataFrame:
    """Add the `slot` that each row's key hashes to and its `shard` from `lookup_table`.

    Assignment depends only on the key and needs no shuffle. Returns one row per input row,
    including duplicates. Equal keys map to the same shard, as do all null keys. Empty input returns
    an empty DataFrame.
    """
    if not 0 < len(lookup_table) <= MAX_SLOTS:
        raise ValueError(f"The table must have 1 to {MAX_SLOTS} slots")
    shard_indices = {
        name: index for index, name in enumerate(sorted(set(lookup_table)))
    }
    slot_owners = nested_literal(
        [shard_indices[name] for name in lookup_table], "array<int>"
    )
    shard_name = nested_literal(list(shard_indices), "array<string>")[F.col("owner")]
    slots = (
        df.sparkSession.range(0, 1, numPartitions=1)
        .select(F.posexplode(slot_owners).alias("slot", "owner"))
        .select("slot", shard_name.alias("shard"))
    )
    slot = F.pmod(F.xxhash64(key), F.lit(len(lookup_table))).cast("int")
    assigned = df.select(pack_row(), slot.alias("slot")).join(
        F.broadcast(slots), "slot"
    )
    return unpack_row(assigned, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Large shards are split across tasks."""
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, isqrt(number) + 1)
    )
