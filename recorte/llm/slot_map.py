"""Rebalance the assignment of a fixed number of virtual slots to shards so that shard sizes are even."""

import bisect
from collections.abc import Sequence

from recorte.errors import SettingsError


def rebalance_slots(
    assignments: Sequence[int], sizes: Sequence[int], num_shards: int, tolerance: float
) -> list[int]:
    """Return slot-to-shard `assignments` that balance the slot `sizes` across `num_shards` shards with few moves.

    Slots of removed shards are reassigned to the least loaded shards, largest first. The most loaded eligible shard
    then repeatedly moves to the least loaded one the slot that best halves their load gap, until the gap is within
    `tolerance` times the mean shard size. If that is not achievable, no shard exceeds the least loaded one by more
    than its own smallest slot.
    """
    if not 1 <= num_shards <= len(sizes):
        raise SettingsError(
            f"{len(sizes)} slots make 1 to {len(sizes)} shards, not {num_shards}."
        )
    assignments = list(assignments)
    loads = [0] * num_shards
    shard_slots = [[] for _ in range(num_shards)]

    def assign_slot(slot: int, shard: int) -> None:
        assignments[slot] = shard
        if sizes[slot]:
            loads[shard] += sizes[slot]
            bisect.insort(shard_slots[shard], (sizes[slot], slot))

    def find_least_loaded() -> int:
        return loads.index(min(loads))

    for slot in sorted(
        range(len(sizes)),
        key=lambda slot: (assignments[slot] >= num_shards, -sizes[slot]),
    ):
        assign_slot(
            slot,
            (
                assignments[slot]
                if assignments[slot] < num_shards
                else find_least_loaded()
            ),
        )

    max_gap = tolerance * sum(sizes) / num_shards
    while True:
        target = find_least_loaded()
        gaps = [load - loads[target] for load in loads]
        candidates = [
            shard
            for shard, gap in enumerate(gaps)
            if gap > max_gap and shard_slots[shard][0][0] < gap
        ]
        if not candidates:
            return assignments
        source = max(candidates, key=gaps.__getitem__)
        size, slot = shard_slots[source].pop(
            max(bisect.bisect(shard_slots[source], (gaps[source] // 2 + 1,)) - 1, 0)
        )
        loads[source] -= size
        assign_slot(slot, target)
