"""Document fingerprints from content-defined chunks (after Xia et al., FastCDC, USENIX ATC 2016).

A chunk ends where the gear hash of the last 16 bytes is below a threshold, so an edit only moves
nearby boundaries. The threshold is stricter below the normal chunk size and looser above it, which
reduces size variance. A fingerprint is the set of a text's chunks, each encoded as one integer
that packs its digest and length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    transform,
    try_divide,
)

from ledgerlens.llm.batches import to_list_array, apply_text_kernel, utf8
from ledgerlens.llm.hashing import (
    GOLDEN_RATIO_64,
    unique_per_segment,
    hash_spans,
    mix64,
)

_WINDOW_BYTES = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)
_LENGTH_BITS = 12
_LENGTH_MASK = 2**_LENGTH_BITS - 1


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. Only the last chunk of a text can be shorter than ``smallest``."""

    smallest: int = 16
    normal: int = 32
    largest: int = 256

    def __post_init__(self) -> None:
        if (
            not _WINDOW_BYTES
            <= self.smallest
            <= self.normal
            <= self.largest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must rise from {_WINDOW_BYTES} to at most {_LENGTH_MASK}"
            )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk boundary offsets for all texts."""
        hashes = _GEAR_TABLE.take(data)
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        base_threshold = 2**_WINDOW_BYTES // self.normal
        size = len(data)

        def find_next_cuts(threshold: int, min_size: int) -> np.ndarray:
            """For each start, find the first end ``min_size`` or more bytes ahead whose hash is
            below ``threshold``.
            """
            ends = np.append(np.flatnonzero(hashes < threshold) + 1, size + self.normal)
            return np.repeat(ends, np.diff(ends, prepend=-1))[
                min_size : min_size + size
            ]

        strict = memoryview(find_next_cuts(base_threshold // 2, self.smallest))
        loose = memoryview(find_next_cuts(base_threshold * 2, self.normal))
        cut_points = [0]
        normal_size = self.normal
        max_size = self.largest
        for pos, end in pairwise(offsets.tolist()):
            while pos < end:
                pos = min(
                    strict[pos] if strict[pos] < pos + normal_size else loose[pos],
                    pos + max_size,
                    end,
                )
                cut_points.append(pos)
        return np.array(cut_points)


def fingerprint(
    text: Column | str, config: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return a text's sorted, distinct encoded chunks. Null and empty texts give an empty array.

    The result depends only on the text, so equal texts and duplicate rows have equal fingerprints.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        cut_points = config.cuts(data, offsets)
        digests = hash_spans(data, cut_points[:-1], cut_points[1:]).view(np.int64)
        chunks = digests << _LENGTH_BITS | np.diff(cut_points)
        return to_list_array(
            *unique_per_segment(chunks, np.searchsorted(cut_points, offsets))
        )

    return apply_text_kernel(fingerprint_batch, "array<long>", text)


def containment(query: Column, reference: Column) -> Column:
    """Return the byte-weighted fraction of ``query`` chunks also in ``reference``, from 0 to 1.

    An empty fingerprint is contained only in another empty one.
    """

    def total_bytes(chunks: Column) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
        )

    ratio = try_divide(
        total_bytes(array_intersect(query, reference)), total_bytes(query)
    )
    return coalesce(ratio, (F.size(reference) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal values."""
    return array_join(transform(chunks, F.hex), " ")
