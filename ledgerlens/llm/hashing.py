"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from ledgerlens.llm.batches import sizes_to_offsets, segment_ids

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def find_runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values, splitting runs at ``breaks``."""
    padded = np.concatenate([[False], mask, [False]])
    before, after = padded[:-1], padded[1:]
    is_start, is_end = after > before, before > after
    is_start[breaks], is_end[breaks] = after[breaks], before[breaks]
    return np.flatnonzero(is_start), np.flatnonzero(is_end)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        # Mix in the remaining length to distinguish block positions and span lengths.
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    offsets = sizes_to_offsets((lengths[long_spans] - 1) >> 3)
    span_ids = segment_ids(offsets)
    positions = starts[long_spans][span_ids] + 8 * (
        np.arange(1, len(span_ids) + 1) - offsets[span_ids]
    )
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(positions, ends[long_spans][span_ids] - positions), offsets[:-1]
    )
    return hashes


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the new segment offsets."""
    sorted_values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        sorted_values[start:stop].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return sorted_values[unique_indices], np.searchsorted(unique_indices, offsets)
