"""SimHash fingerprints, and bit masks that guarantee similar fingerprints share a blocking key."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
)

FINGERPRINT_BITS = 64
# Each long packs two counters: bit b's in the lower half and bit b + 32's in the upper half.
LANE_MASK = 1 + 2**32
# Key bits beyond log2(n_items), to keep random collisions rare.
SPARE_BITS = 4


def simhash(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's ``fingerprint`` from the bits set in over half of its ``feature`` longs.

    Null features are ignored, and a key without features gets the fingerprint 0.
    """
    feature = col("feature")
    bit_counts = [
        F.sum(coalesce(shiftrightunsigned(feature, bit), lit(0)).bitwiseAND(LANE_MASK))
        for bit in range(FINGERPRINT_BITS // 2)
    ]
    # Adding the bias carries into a counter's bit 30 only when it exceeds half the feature count.
    bias = (2**30 - 1 - shiftright(count(feature), 1)) * LANE_MASK
    counts = features.groupBy(*keys).agg(
        bias.alias("bias"),
        *(total.alias(f"ones_{bit}") for bit, total in enumerate(bit_counts)),
    )
    bit_exprs = (
        f"((((ones_{bit} + bias) >>> 30) & {LANE_MASK}) << {bit})"
        for bit in range(FINGERPRINT_BITS // 2)
    )
    return counts.select(*keys, expr(" | ".join(bit_exprs)).alias("fingerprint"))


def hamming_distance(left: str | Column, right: str | Column) -> Column:
    left, right = (
        col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return bit_count(left.bitwiseXOR(right))


def pigeonhole_masks(
    distance: int, n_items: int, unit_bits: int = 1, entropy: float = FINGERPRINT_BITS
) -> list[int]:
    """Return masks such that longs differing in at most ``distance`` units match under at least one.

    Units of ``unit_bits`` bits are assigned to blocks round-robin, and each mask omits ``distance``
    blocks. A larger ``n_items`` uses more blocks, so keys retain more of the ``entropy`` bits that
    the longs carry. This affects the cost of a search but never its results.
    """
    n_units = FINGERPRINT_BITS // unit_bits
    if not 0 <= distance <= n_units - 2:
        raise ValueError(
            f"The distance must lie between 0 and {n_units - 2}, not {distance}."
        )
    required_bits = math.log2(max(n_items, 1)) + SPARE_BITS
    n_blocks = distance + 2
    while entropy * (1 - distance / n_blocks) < required_bits and n_blocks < min(
        n_units, 4 * distance
    ):
        n_blocks += 1
    unit_mask = 2**unit_bits - 1
    block_masks = [
        sum(
            unit_mask << unit_index * unit_bits
            for unit_index in range(block, n_units, n_blocks)
        )
        for block in range(n_blocks)
    ]
    return [
        to_signed_long(sum(selected))
        for selected in combinations(block_masks, n_blocks - distance)
    ]


def to_signed_long(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed long."""
    return bits - 2**FINGERPRINT_BITS if bits >= 2 ** (FINGERPRINT_BITS - 1) else bits
