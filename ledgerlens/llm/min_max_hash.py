"""Word shingling and min-max hash signatures (Ji et al., ICDM 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and likewise for the maximum. Using both halves the number of permutations needed, and
the two matches are slightly anti-correlated, which lowers the variance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ledgerlens.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    apply_text_kernel,
    utf8,
)
from ledgerlens.llm.hashing import (
    GOLDEN_RATIO_64,
    unique_per_segment,
    hash_spans,
    is_space,
    mix64,
    find_runs,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    Texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` %. Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than
    ``words`` words yields a single shingle. With 32 ``bands`` of 5 ``rows``, the false negative
    rate at exactly 80% similarity is three in a million.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5

    def shingles(self, text: Column | str) -> Column:
        """Return the 64-bit hashes of a text's distinct shingles."""
        return apply_text_kernel(
            lambda texts: to_list_array(*self.shingle_sets(texts)), "array<long>", text
        )

    def sketch(self, text: Column | str) -> Column:
        """Return the shingle set's ``size``, 128-bit ``digest`` and LSH buckets (``bands``)."""
        return apply_text_kernel(
            self._sketch, "size long, digest binary, bands array<long>", text
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle sets of all texts and their offsets."""
        data, offsets = utf8(pc.ascii_lower(texts))
        starts, ends = find_runs(~is_space(data), offsets)
        offsets = np.searchsorted(starts, offsets)
        # Zero-pad each text so that one with too few words still fills a single shingle.
        pad_width = self.words - 1
        padded = np.insert(
            hash_spans(data, starts, ends), np.repeat(offsets[1:], pad_width), 0
        )
        rolling_hashes = padded[: len(padded) - pad_width].copy()
        for shift in range(1, self.words):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.diff(offsets)
        counts = np.maximum(counts - pad_width, counts > 0)
        shingle_offsets = sizes_to_offsets(counts)
        index_shifts = (
            offsets[:-1] + pad_width * np.arange(len(counts)) - shingle_offsets[:-1]
        )
        return unique_per_segment(
            mix64(
                rolling_hashes[
                    np.arange(shingle_offsets[-1]) + np.repeat(index_shifts, counts)
                ]
            ),
            shingle_offsets,
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one signature column per non-empty set: per-permutation minima, then maxima."""
        signature_length = self.bands * self.rows
        seeds = mix64(
            np.arange(1, (signature_length + 1) // 2 + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        values = (shingles >> 32).astype(np.uint32)
        extrema = np.empty((2, len(seeds), len(starts)), np.uint32)
        for idx, (multiplier, increment) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2)
        ):
            permuted = values * (multiplier | 1)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=extrema[0, idx])
            np.maximum.reduceat(permuted, starts, out=extrema[1, idx])
        return np.concatenate(extrema)[:signature_length]

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        position_bits = (
            np.arange(self.bands * self.rows, dtype=np.uint64)[:, None] << 32
        )
        row_hashes = mix64(self.signatures(shingles, starts) | position_bits)
        buckets = (
            row_hashes.reshape(self.bands, self.rows, len(starts)).sum(axis=1).T.ravel()
        )
        digests = np.zeros((len(texts), 2), np.uint64)
        for half, values in enumerate((shingles, mix64(shingles))):
            digests[sizes > 0, half] = np.add.reduceat(values, starts)
        fields = {
            "size": sizes,
            "digest": pa.array([digest.tobytes() for digest in digests], pa.binary()),
            "bands": to_list_array(buckets, sizes_to_offsets(self.bands * (sizes > 0))),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
