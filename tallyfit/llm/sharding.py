"""Partition records into size-balanced shards using only built-in Spark functions.

Each record hashes to one of a fixed number of virtual slots, and a small, versioned map assigns
slots to shards. Rebalancing updates the map, so only records in reassigned slots change shard.
Records with identical text share a slot, unless their total size exceeds the target shard size.
"""

import heapq
import json
from bisect import bisect_left, insort
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyfit.errors import StoredStateError
from tallyfit.llm.documents import materialize_with_row_ids, join_results
from tallyfit.operators.running import with_row_number
from tallyfit.sources.journal import Journal
from tallyfit.sources.scratch import materialize

N_SLOTS = 4096
RECORD_OVERHEAD_BYTES = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed overhead."""
    return zeroifnull(octet_length("text")).cast("bigint") + RECORD_OVERHEAD_BYTES


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard map. ``salted`` lists text hashes salted with ``doc_id``."""

    version: int
    n_shards: int
    shard_of_slot: list[int]
    salted: list[int]

    def virtual_slot(self) -> Column:
        """Return a record's virtual slot, computed from its ``doc_id`` and ``text``."""
        return _virtual_slot(xxhash64("text"), self.salted, len(self.shard_of_slot))

    def shard(self) -> Column:
        """Return the shard a record is assigned to."""
        shards = from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")
        return shards[self.virtual_slot()]


class ShardMaps:
    """Stores the immutable versions of a dataset's shard map in a single-writer directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)

    def get(self, version: int | None = None) -> ShardMap:
        """Return the given version (1-based), or the latest by default."""
        version = self._journal.version if version is None else version
        if not 1 <= version <= self._journal.version:
            raise StoredStateError(
                f"{self._journal.path} holds no shard map of version {version}"
            )
        return ShardMap(**self._journal.state_at(version))

    def balance(
        self, docs: DataFrame, n_shards: int, n_slots: int = N_SLOTS
    ) -> ShardMap:
        """Store and return a new version that balances ``docs`` across ``n_shards``.

        Starts from the latest version and moves a slot only if that reduces skew. ``n_slots`` is
        fixed by the first version. Empty slots are assigned too, so future records have a shard.
        """
        latest = (
            self.get() if self._journal.version else ShardMap(0, 0, [-1] * n_slots, [])
        )
        n_slots = len(latest.shard_of_slot)
        if not 1 <= n_shards <= n_slots:
            raise ValueError(f"n_shards must be from 1 to {n_slots}")
        text_hash = xxhash64("text").alias("group")
        sizes = materialize(
            docs.select("doc_id", text_hash, record_size().alias("size")), "sizes"
        )
        salted = _find_oversized_groups(sizes, n_shards)
        slot = _virtual_slot(col("group"), salted, n_slots)
        slot_sizes = dict(sizes.groupBy(slot).agg(F.sum("size")).collect())
        # Add one byte per slot so that empty slots are distributed evenly.
        weights = [slot_sizes.get(slot_id, 0) + 1 for slot_id in range(n_slots)]
        shards = rebalance_slots(latest.shard_of_slot, weights, n_shards)
        new_map = ShardMap(latest.version + 1, n_shards, shards, salted)
        self._journal.record(asdict(new_map))
        return new_map


def assign_shards(
    docs: DataFrame, shard_map: ShardMap, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` (default: all) and add ``virtual_slot``, ``shard`` and ``position``.

    Positions are consecutive from 0 within a shard, ordered by virtual slot and id. Duplicate rows
    share a shard but get distinct positions. Null texts are grouped like any other value, and empty
    input returns no rows. Existing columns with the three new names are replaced.
    """
    assigned = docs.select(
        struct(*columns or "*").alias("row"),
        "doc_id",
        xxhash64("text").alias("group"),
        shard_map.virtual_slot().alias("virtual_slot"),
        shard_map.shard().alias("shard"),
    )
    rows = materialize_with_row_ids(assigned)
    sort_keys = ["virtual_slot", "doc_id", "group", "row_id"]
    numbered = with_row_number(rows.drop("row"), "number", ["shard"], sort_keys)
    position = (col("number") - 1).alias("position")
    return join_results(
        rows, numbered.select("row_id", "virtual_slot", "shard", position)
    )


def moved_records(docs: DataFrame, old: ShardMap, new: ShardMap) -> DataFrame:
    """Return ``doc_id``, ``old_shard`` and ``new_shard`` for rows that change shard."""
    shards = docs.select(
        "doc_id", old.shard().alias("old_shard"), new.shard().alias("new_shard")
    )
    return shards.filter(col("old_shard") != col("new_shard"))


def rebalance_slots(
    shard_of_slot: list[int], weights: list[int], n_shards: int
) -> list[int]:
    """Greedily move slots to the least-loaded shard until no single move improves the balance.

    Slots without a valid shard are assigned first, largest first, each to the least-loaded shard.
    """
    slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    unassigned = []
    for slot, shard in enumerate(shard_of_slot):
        insort(
            slots[shard] if 0 <= shard < n_shards else unassigned, (weights[slot], slot)
        )
    loads = sorted(
        (sum(weight for weight, _ in items), shard) for shard, items in enumerate(slots)
    )
    for weight, slot in reversed(unassigned):
        load, shard = loads[0]
        insort(slots[shard], (weight, slot))
        heapq.heapreplace(loads, (load + weight, shard))

    while True:
        loads.sort()
        min_load, target_shard = loads[0]
        candidates = (
            n
            for n in range(n_shards - 1, 0, -1)
            if loads[n][0] > min_load
            and slots[loads[n][1]][0][0] < loads[n][0] - min_load
        )
        if (source_idx := next(candidates, None)) is None:
            break
        load, shard = loads[source_idx]
        # Move the largest slot of at most half the load difference, or the smallest if none fits.
        n_eligible = bisect_left(slots[shard], ((load - min_load) // 2 + 1, 0))
        moved = slots[shard].pop(max(n_eligible - 1, 0))
        insort(slots[target_shard], moved)
        loads[0], loads[source_idx] = (min_load + moved[0], target_shard), (
            load - moved[0],
            shard,
        )

    assignments = {
        slot: shard for shard, items in enumerate(slots) for _, slot in items
    }
    return [assignments[slot] for slot in range(len(weights))]


def _virtual_slot(text_hash: Column, salted: list[int], n_slots: int) -> Column:
    slot_key = when(text_hash.isin(salted), xxhash64(text_hash, "doc_id")).otherwise(
        text_hash
    )
    return pmod(slot_key, lit(n_slots)).cast("int")


def _find_oversized_groups(sizes: DataFrame, n_shards: int) -> list[int]:
    """Return hashes of duplicate groups above the mean shard size (fewer than ``n_shards``)."""
    mean_size = (sizes.agg(F.sum("size")).first()[0] or 0) / n_shards
    groups = sizes.groupBy("group").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    return sorted(
        row.group for row in groups.filter(f"size > {mean_size} AND n > 1").collect()
    )
