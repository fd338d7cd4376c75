"""Find token sequences shared by multiple pages using a suffix array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlens.llm.hashing import GOLDEN_RATIO_64, mix64


class SubstringCounts(NamedTuple):
    """64-bit substring hashes in ascending order, and the number of pages containing each."""

    hashes: np.ndarray
    pages: np.ndarray


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the suffix array and suffix ranks of non-negative ``tokens`` by prefix doubling.

    Only the first ``depth`` tokens are compared. Suffixes that tie are adjacent and share a rank.
    """
    order = None
    ranks = tokens.astype(np.int64) + 1
    prefix_len = 1
    while order is None or prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        keys = ranks << 32
        next_ranks = ranks[step:]
        keys[: len(next_ranks)] |= next_ranks
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)
        prefix_len += step
    return order, ranks


def count_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> SubstringCounts:
    """Count the pages containing each distinct substring of ``length`` tokens.

    ``tokens`` holds the concatenated token streams, and ``page_ids`` gives each token's page.
    Counts are additive across disjoint sets of pages.
    """
    order, ranks = sort_suffixes(
        pa.array(tokens).dictionary_encode().indices.to_numpy(), length
    )
    order = order[_within_page_mask(page_ids, length)[order]]
    ranks = ranks[order]
    rank_page_keys = np.sort(ranks << 32 | page_ids[order])
    counts = np.bincount(rank_page_keys[np.diff(rank_page_keys, prepend=0) != 0] >> 32)
    is_first = np.diff(ranks, prepend=0) != 0
    hashes = _hash_substrings(tokens, length)[order[is_first]]
    hash_order = np.argsort(hashes)
    return SubstringCounts(hashes[hash_order], counts[ranks[is_first]][hash_order])


def list_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct substring hashes and a mask of those occurring more than once."""
    hashes = np.sort(
        _hash_substrings(tokens, length)[_within_page_mask(page_ids, length)]
    )
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = hashes[1:] != hashes[:-1]
    return hashes[is_boundary[:-1]], ~is_boundary[1:][is_boundary[:-1]]


def count_pages(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, wanted: np.ndarray
) -> np.ndarray:
    """Count the pages containing each hash in ``wanted``, which must be sorted ascending.

    The suffix array is built only over the token ranges covered by those substrings.
    """
    starts, _ = _find_occurrences(tokens, page_ids, length, wanted)
    is_covered = np.zeros(len(tokens), bool)
    for shift in range(length):
        is_covered[starts + shift] = True
    # A zero separator token after each range prevents matches from spanning two ranges.
    indices = np.flatnonzero(is_covered | np.roll(is_covered, 1))
    counts = count_substrings(
        tokens[indices] * is_covered[indices], page_ids[indices], length
    )
    hash_idx, wanted_idx = _match_hashes(counts.hashes, wanted)
    return np.bincount(wanted_idx, counts.pages[hash_idx], len(wanted)).astype(np.int64)


def max_page_frequencies(
    tokens: np.ndarray,
    page_ids: np.ndarray,
    length: int,
    global_counts: SubstringCounts | None = None,
) -> np.ndarray:
    """Return each token's maximum page count over covering substrings of at least ``length``.

    When processing a subset of the pages, pass the counts over all pages as ``global_counts``.
    Substrings missing from it are treated as unique.
    """
    if global_counts is None:
        global_counts = count_substrings(tokens, page_ids, length)
    start_counts = np.ones(len(tokens), np.int64)
    starts, hash_idx = _find_occurrences(tokens, page_ids, length, global_counts.hashes)
    start_counts[starts] = global_counts.pages[hash_idx]
    max_counts = start_counts.copy()
    for shift in range(1, length):
        np.maximum(max_counts[shift:], start_counts[:-shift], out=max_counts[shift:])
    return max_counts


def _find_occurrences(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of each matching substring and its hash's index in ``wanted``."""
    starts, wanted_idx = _match_hashes(_hash_substrings(tokens, length), wanted)
    within_page = _within_page_mask(page_ids, length)[starts]
    return starts[within_page], wanted_idx[within_page]


def _match_hashes(
    hashes: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching values in ``hashes`` and ``wanted`` (sorted ascending)."""
    # Prefilter with a bitmap of the low bits so that most hashes skip the binary search.
    mask = 2 ** (len(wanted).bit_length() + 4) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[wanted & mask] = True
    candidate_idx = np.flatnonzero(bitmap[hashes & mask])
    wanted_idx = np.searchsorted(wanted[:-1], hashes[candidate_idx])
    is_match = wanted[wanted_idx] == hashes[candidate_idx]
    return candidate_idx[is_match], wanted_idx[is_match]


def _within_page_mask(page_ids: np.ndarray, length: int) -> np.ndarray:
    mask = np.zeros(len(page_ids), bool)
    end_page_ids = page_ids[length - 1 :]
    mask[: len(end_page_ids)] = page_ids[: len(end_page_ids)] == end_page_ids
    return mask


def _hash_substrings(tokens: np.ndarray, length: int) -> np.ndarray:
    token_hashes = mix64(tokens.astype(np.uint64) + GOLDEN_RATIO_64)
    hashes = token_hashes.copy()
    for shift in range(1, length):
        hashes *= GOLDEN_RATIO_64
        hashes[:-shift] += token_hashes[shift:]
    return hashes.view(np.int64)
