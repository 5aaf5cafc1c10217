"""Bit-sliced Hamming distance search over 64-bit fingerprints, stored in blocks of 64.

Word ``b`` of a block holds bit ``b`` of its 64 fingerprints, one per lane. A single XOR compares one query bit
against the whole block, and all 64 distances are accumulated in parallel in bit-sliced counters.
"""

from __future__ import annotations

import numpy as np

from riskframe.llm.batches import concat_ranges

BITS = LANES = 64

_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_LANE_PREFIX_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and then by block."""
    blocks = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).reshape(
        -1, LANES, BITS
    )
    return (
        np.packbits(blocks.transpose(2, 0, 1).ravel(), bitorder="little")
        .view("<u8")
        .reshape(BITS, len(blocks))
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with Hamming distance at most ``radius`` within each bucket delimited by ``offsets``."""
    planes = to_bit_planes(fingerprints)
    query_idx, block_idx, rejected = _get_candidate_blocks(offsets)

    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = radius.bit_length()
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(query_idx), _ALL_LANES_MASK * np.uint64(bias >> digit & 1))
        for digit in range(counter_bits)
    ]
    queries = fingerprints[query_idx]
    for bit in range(BITS):
        carry = planes[bit][block_idx] ^ ((queries >> bit & 1) * _ALL_LANES_MASK)
        for digit, counter in enumerate(counters):
            counters[digit], carry = counter ^ carry, counter & carry
        rejected |= carry
        if (bit + 1) % _PLANES_BETWEEN_CHECKS == 0:
            active = rejected != _ALL_LANES_MASK
            query_idx, block_idx, rejected, queries, *counters = (
                arr[active]
                for arr in (query_idx, block_idx, rejected, queries, *counters)
            )
    match_idx, lane = np.nonzero(unpack_bits(~rejected))
    return query_idx[match_idx], block_idx[match_idx] * LANES + lane


def _get_candidate_blocks(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each index with the blocks covering the later entries in its bucket, and mask out all other lanes."""
    indices = np.arange(offsets[-1])
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    block_counts = (bucket_ends - 1) // LANES - indices // LANES + 1
    query_idx = np.repeat(indices, block_counts)
    block_idx = concat_ranges(indices // LANES, block_counts)
    prefix_mask = _LANE_PREFIX_MASKS[
        np.clip(query_idx + 1 - block_idx * LANES, 0, LANES)
    ]
    suffix_mask = ~_LANE_PREFIX_MASKS[
        np.clip(bucket_ends[query_idx] - block_idx * LANES, 0, LANES)
    ]
    return query_idx, block_idx, prefix_mask | suffix_mask
