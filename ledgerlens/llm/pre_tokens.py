"""Split texts into pre-tokens, the units that a byte-level BPE tokenizer never merges across."""

from __future__ import annotations

import itertools
import re
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerlens.llm.batches import segment_ids, to_string_array, utf8

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_UNPRINTABLE = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Exclude the apostrophe, which may start a contraction, and "<", which may start a special token.
_PUNCTUATION = "".join(sorted(set(string.punctuation) - set("'<")))
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(_LETTERS.encode())] = _LETTER
_BYTE_CLASSES[list(_PUNCTUATION.encode())] = _MARK

_PROBE_PARTS = (
    _LETTERS,
    _PUNCTUATION,
    string.whitespace,
    " ",
    "it's 2024",
    "Жук e\u0301",
)


@dataclass(frozen=True)
class PreTokenizer:
    """Pre-tokenizer backed by a tokenizer definition that is parsed lazily on first use.

    ``plain_words`` means the tokenizer drops whitespace, lowercases, and splits letters from
    punctuation. It enables a vectorised fast path for words made only of Latin-1 letters and ASCII
    punctuation. All other text falls back to the tokenizer's own normaliser and pre-tokenizer.
    """

    definition: str
    plain_words: bool

    @staticmethod
    def load(path: str) -> PreTokenizer:
        """Load a tokenizer file; raise ``ValueError`` if pre-tokens cannot reproduce its counts."""
        definition = Path(path).read_text(encoding="utf-8")
        for plain_words in (True, False):
            if PreTokenizer(definition, plain_words)._matches_tokenizer():
                return PreTokenizer(definition, plain_words)
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return parallel arrays of row indices and pre-tokens, in no particular order."""
        if not self.plain_words:
            return self._split_each(texts)
        data, offsets = utf8(texts)
        classes = _BYTE_CLASSES.take(data)
        is_run_boundary = np.ones(len(data) + 1, bool)
        is_run_boundary[1:-1] = classes[1:] != classes[:-1]
        is_run_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_run_boundary)
        classes = classes[run_offsets[:-1]]
        offsets = np.searchsorted(run_offsets, offsets)
        run_rows = segment_ids(offsets)
        is_space = classes == _SPACE

        # A word is a sequence of runs between spaces. One _OTHER byte sends it to the slow path.
        is_word_boundary = np.append(is_space, True) | np.append(True, is_space)
        is_word_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)
        slow_mask = np.zeros(len(word_offsets) - 1, bool)
        slow_mask[
            np.searchsorted(word_offsets, np.flatnonzero(classes == _OTHER), "right")
            - 1
        ] = True
        word_idx, slow_tokens = self._split_each(
            to_string_array(data, run_offsets[word_offsets]).filter(slow_mask)
        )

        fast_idx = np.flatnonzero(
            ~is_space & ~np.repeat(slow_mask, np.diff(word_offsets))
        )
        fast_tokens = pc.utf8_lower(to_string_array(data, run_offsets).take(fast_idx))
        rows = np.concatenate(
            [run_rows[fast_idx], run_rows[word_offsets[:-1][slow_mask]][word_idx]]
        )
        return rows, pa.concat_arrays([fast_tokens, slow_tokens])

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens that each pre-token encodes to."""
        tokenize = self._tokenizer.model.tokenize
        special_tokens = self._special

        def count(text: str) -> int:
            byte_level_text = text.encode().decode("latin-1").translate(_UNPRINTABLE)
            return 1 if text in special_tokens else len(tokenize(byte_level_text))

        return pa.array(
            map(count, pre_tokens.to_numpy(zero_copy_only=False)), pa.int64()
        )

    def _split_each(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        encoded = texts.dictionary_encode()
        tokens = pa.array(
            map(self._split_one, encoded.dictionary.to_pylist()), pa.list_(pa.utf8())
        )
        tokens = tokens.take(encoded.indices)
        return pc.list_parent_indices(tokens).to_numpy(), tokens.flatten()

    def _split_one(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        parts = self._special_pattern.split(text)
        tokens = parts[1::2]
        for part in parts[::2]:
            normalized = (
                normalizer.normalize_str(part) if normalizer is not None else part
            )
            tokens += [
                normalized[start:end]
                for _, (start, end) in pre_tokenizer.pre_tokenize_str(normalized)
            ]
        return tokens

    def _matches_tokenizer(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._tokenizer.pre_tokenizer is None or any(
            token.single_word or token.lstrip or token.rstrip for token in added_tokens
        ):
            return False
        pairs = itertools.product([*_PROBE_PARTS, "".join(self._special)], repeat=2)
        probe = " ".join([*map("".join, pairs), *self._special])
        _, pre_tokens = self.split(pa.array([probe]))
        expected_count = len(self._tokenizer.encode(probe, add_special_tokens=False))
        splits_match = sorted(pre_tokens.to_pylist()) == sorted(self._split_one(probe))
        return (
            splits_match
            and pc.sum(self.count_pieces(pre_tokens)).as_py() == expected_count
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _special(self) -> set[str]:
        return {
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
