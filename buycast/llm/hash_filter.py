"""A bounded-size Bloom filter for discarding most non-matching hashes before a join."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned

MAX_SLOT_BITS = 22  # 32 MB

# Each hash sets four bits in one 64-bit slot, selected by its 6-bit fields at these offsets.
_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. It has no false negatives; false positives increase as it fills."""

    slots: np.ndarray
    slot_bits: int

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        mask = np.zeros_like(hashes)
        for shift in _SHIFTS:
            mask |= 1 << ((hashes >> shift) & 63)
        return (
            self.slots[hashes.view(np.uint64) >> (64 - self.slot_bits)] & mask == mask
        )


def broadcast_bloom_filter(df: DataFrame, column: str) -> Broadcast:
    """Broadcast a ``BloomFilter`` of a 64-bit hash column, collecting only the aggregated slots."""
    slot_bits = min(math.ceil(math.log2(4 * df.count() + 2)), MAX_SLOT_BITS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))" for shift in _SHIFTS
    )
    occupied_slots = (
        df.groupBy(shiftrightunsigned(column, 64 - slot_bits).alias("slot"))
        .agg(expr(f"bit_or({mask}) AS bits"))
        .toArrow()
    )
    slots = np.zeros(1 << slot_bits, np.int64)
    slots[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(BloomFilter(slots, slot_bits))
