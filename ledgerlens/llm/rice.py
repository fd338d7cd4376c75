"""Rice coding of integer lists to reduce shuffle size, using roughly log2(mean) bits per value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerlens.llm.batches import sizes_to_offsets, segment_ids, utf8

# A list's first value is stored separately. Each other value is split into ``width`` low bits
# and a unary-coded quotient.
RICE_CODE_TYPE = pa.struct(
    {"first": pa.int64(), "width": pa.int8(), "low": pa.binary(), "high": pa.binary()}
)


def encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rice-encode each list. Lists must be non-empty; only their first value may be negative."""
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    list_ids = segment_ids(offsets)
    tail = values.astype(np.uint64)
    tail[starts] = 0
    widths = np.log2(
        np.maximum(np.bincount(list_ids, tail.astype(float)) / sizes, 1)
    ).astype(np.int8)
    value_widths = widths.view(np.uint8)[list_ids]
    positions = np.arange(len(list_ids)) - starts[list_ids]

    low_offsets = sizes_to_offsets((sizes * widths + 7) // 8)
    low = np.zeros(8 * low_offsets[-1], np.uint8)
    bit_offsets = 8 * low_offsets[list_ids] + positions * value_widths
    for width in np.unique(widths[widths > 0]).tolist():
        mask = value_widths == width
        value_bytes = tail[mask].astype("<u8").view(np.uint8).reshape(-1, 8)
        _fields(low, width)[bit_offsets[mask]] = np.unpackbits(
            value_bytes, axis=1, count=width, bitorder="little"
        )

    unary_offsets = sizes_to_offsets((tail >> value_widths).astype(np.int64) + 1)
    high_offsets = sizes_to_offsets((np.diff(unary_offsets[offsets]) + 7) // 8)
    high = np.zeros(8 * high_offsets[-1], np.uint8)
    high[
        unary_offsets[1:]
        - 1
        + (8 * high_offsets[:-1] - unary_offsets[starts])[list_ids]
    ] = 1
    arrays = (
        values[starts],
        widths,
        _pack_bits(low, low_offsets),
        _pack_bits(high, high_offsets),
    )
    return pa.StructArray.from_arrays(arrays, fields=list(RICE_CODE_TYPE))


def decode(codes: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode` into flat values and list offsets."""
    combined = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    first_values, widths, *bitstreams = combined.flatten()
    (low, low_offsets), (high, high_offsets) = map(utf8, bitstreams)
    stop_bits = np.flatnonzero(np.unpackbits(high).view(bool))
    offsets = np.searchsorted(stop_bits, 8 * high_offsets)
    starts = offsets[:-1]
    list_ids = segment_ids(offsets)
    widths = widths.to_numpy()
    value_widths = widths.view(np.uint8)[list_ids]
    positions = np.arange(len(list_ids)) - starts[list_ids]

    values = (np.diff(stop_bits, prepend=-1) - 1).astype(np.uint64) << value_widths
    low = np.unpackbits(low)
    bit_offsets = 8 * low_offsets[list_ids] + positions * value_widths
    for width in np.unique(widths[widths > 0]).tolist():
        mask = value_widths == width
        value_bytes = np.packbits(
            _fields(low, width)[bit_offsets[mask]], axis=1, bitorder="little"
        )
        values[mask] |= (
            np.pad(value_bytes, ((0, 0), (0, 8 - value_bytes.shape[1])))
            .view("<u8")
            .ravel()
        )
    values = values.view(np.int64)
    values[starts] = first_values.to_numpy()
    return values, offsets


def encode_sorted(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each non-decreasing list, then Rice-encode the deltas."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return encode(deltas, offsets)


def decode_sorted(codes: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_sorted` into flat values and list offsets."""
    deltas, offsets = decode(codes)
    prefix_sums = sizes_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _fields(bits: np.ndarray, width: int) -> np.ndarray:
    """Return a writable sliding window view of the ``width`` bits starting at each position."""
    return np.lib.stride_tricks.sliding_window_view(bits, width, writeable=True)


def _pack_bits(bits: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.packbits(bits)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
