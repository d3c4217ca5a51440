"""Bit-sliced comparison of 64-bit fingerprints.

A block of 64 fingerprints is stored as 64 bit planes, each holding one bit of every fingerprint.
One XOR then compares a bit of a probe with the whole block, and carry-save adders keep the 64
Hamming distances in a few words. A block is pruned once all its distances exceed the radius.
"""

import numpy as np

from framewell.operators.batches import slice_by_size, ranges
from framewell.operators.components import compute_star_edges

BITS = 64

_ALL_LANES_MASK = np.uint64(2**BITS - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISONS_PER_BATCH = 1 << 15


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Lane `n` of `planes[bit, block]` comes from fingerprint `64 * block + n`.
    """
    blocks = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).reshape(
        -1, BITS, BITS
    )
    planes = np.packbits(blocks.transpose(2, 0, 1).ravel(), bitorder="little")
    return planes.view("<u8").reshape(BITS, -1)


def find_matching_lanes(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block selected by `lane_masks`.

    Returns the probe index and lane of each match within Hamming distance `radius`.
    """
    # Bias the counters so that they overflow as soon as a distance exceeds the radius.
    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES_MASK * (bias >> i & 1)) for i in range(width)
    ]
    probe_indices = np.arange(len(probes))

    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[b, blocks] ^ -((probes >> b) & 1) for b in (bit, bit + 1)
        )
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for i in range(1, width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lane_masks = lane_masks & ~carry

        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks, *counters = (
                values[active]
                for values in (probe_indices, probes, blocks, lane_masks, *counters)
            )
    matched, lanes = np.nonzero(_unpack_bits(lane_masks))
    return probe_indices[matched], lanes


def link_buckets(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Connect the rows of each bucket whose fingerprints differ in at most `radius` bits.

    `offsets` holds the bucket boundaries. Instead of every matching pair, the result has at most
    one edge per row and preserves the connected components. Its shape is `(2, num_edges)`.
    """
    planes = to_bit_planes(fingerprints)
    starts = np.arange(len(fingerprints)) + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    block_counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)

    edges = np.empty((2, 0), np.int64)
    for batch in slice_by_size(block_counts, _COMPARISONS_PER_BATCH):
        rows = np.repeat(starts[batch] - 1, block_counts[batch])
        blocks = ranges(starts[batch] // BITS, block_counts[batch])
        skipped_below = np.maximum(starts[rows] - blocks * BITS, 0).astype(np.uint64)
        skipped_above = np.maximum((blocks + 1) * BITS - ends[rows], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES_MASK << skipped_below) & (
            _ALL_LANES_MASK >> skipped_above
        )
        matched, lanes = find_matching_lanes(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        if len(matched):
            edges = compute_star_edges(
                np.hstack([edges, [rows[matched], blocks[matched] * BITS + lanes]])
            )
    return edges
