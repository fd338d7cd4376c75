"""SentencePiece BPE vocabulary and a dynamic programming encoder over text prefixes.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the encoding of
its own concatenated text. Each prefix therefore has exactly one possible last piece: of the pieces
ending at that position, the one compatible with the last piece of the preceding prefix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
from sentencepiece import sentencepiece_model_pb2

# SentencePiece's whitespace marker. It is replaced with a literal space on load.
SPACE_SYMBOL = "▁"

_PAIR_CACHE_SIZE = 1 << 18
_NO_MERGE = -math.inf


@dataclass(frozen=True)
class PieceModel:
    """Ids and merge scores of the normal pieces, plus the decoded bytes for every id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    adds_blank: bool

    @staticmethod
    def load(path: str) -> PieceModel:
        """Load a BPE model with byte fallback and no normalisation, or raise ``ValueError``."""
        proto = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        kind = proto.SentencePiece
        if (
            trainer.model_type != trainer.BPE
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or any(
                piece.type in (kind.USER_DEFINED, kind.UNUSED) for piece in proto.pieces
            )
        ):
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")
        model = PieceModel({}, {}, {}, [], normalizer.add_dummy_prefix)
        for piece_id, piece in enumerate(proto.pieces):
            surface = b""
            if piece.type == kind.NORMAL:
                text = piece.piece.replace(SPACE_SYMBOL, " ")
                model.ids[text], model.scores[text], surface = (
                    piece_id,
                    piece.score,
                    text.encode(),
                )
            elif piece.type == kind.BYTE:
                surface = bytes([int(piece.piece.strip("<>"), 16)])
                model.byte_ids[surface[0]] = piece_id
            elif piece.type == kind.UNKNOWN:
                surface = trainer.unk_surface.encode()
            model.surfaces.append(surface)
        return model


class PrefixTable:
    """Linear-time BPE encoder with a bounded LRU cache of pair compatibility checks."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            _make_compatibility_check(model.scores)
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as piece ids. Out-of-vocabulary characters fall back to UTF-8 bytes."""
        is_compatible = self._compatible
        model = self._model
        # last_piece[pos] ends the encoding of text[:pos + 1]. Index -1 is an extra sentinel entry.
        last_piece = [""] * (len(text) + 1)
        for pos, piece in self._automaton.iter(text):
            if not last_piece[pos] and is_compatible(
                last_piece[pos - len(piece)], piece
            ):
                last_piece[pos] = piece
        reversed_ids, pos = [], len(text) - 1
        while pos >= 0:
            if piece := last_piece[pos]:
                reversed_ids.append(model.ids[piece])
            else:
                reversed_ids += [
                    model.byte_ids[byte] for byte in reversed(text[pos].encode())
                ]
            pos -= len(piece) or 1
        return reversed_ids[::-1]


def _make_compatibility_check(scores: dict[str, float]):
    get_score = scores.get

    def is_compatible(left: str, right: str) -> bool:
        """Check that BPE (highest score first, leftmost on ties) yields exactly these pieces."""
        symbols = list(left + right)
        boundary = len(left) - 1
        merge_scores = [
            get_score(a + b, _NO_MERGE) for a, b in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > _NO_MERGE:
            pos = merge_scores.index(best_score)
            if pos == boundary:
                return False
            boundary -= pos < boundary
            symbols[pos] += symbols.pop(pos + 1)
            del merge_scores[pos]
            if pos:
                merge_scores[pos - 1] = get_score(
                    symbols[pos - 1] + symbols[pos], _NO_MERGE
                )
            if pos < len(merge_scores):
                merge_scores[pos] = get_score(
                    symbols[pos] + symbols[pos + 1], _NO_MERGE
                )
        return len(symbols) == (2 if left else 1)

    return is_compatible
