"""Encode a text column to SentencePiece token ids, and decode it back, without a shuffle.

Texts are split between any two adjacent bytes that never occur together in a piece, since no merge
can cross such a boundary. Each distinct segment in a slice is then encoded once with the prefix
table.

Every input row, including duplicates, yields one output row. Existing columns with the same name as
an output column are overwritten.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf

from ledgerlens.llm.batches import (
    flat,
    to_list_array,
    slice_by_size,
    to_string_array,
    slice_texts,
    utf8,
    sanitize_text,
)
from ledgerlens.llm.piece_model import SPACE_SYMBOL, PieceModel, PrefixTable

_SLICE_BYTES = 2 * 1024 * 1024
_SLICE_IDS = 512 * 1024
_MAX_CACHE_BYTES = 32 * 1024 * 1024
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


class _Encoder:
    """Encodes slices of texts, keeping a bounded cache of encoded segments across slices."""

    def __init__(self, model: PieceModel) -> None:
        self._table = PrefixTable(model)
        self._prefix = " " if model.adds_blank else ""
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
        pieces = np.frombuffer(b"\xff".join(map(str.encode, model.ids)), np.uint8)
        self._separable = np.arange(1 << 16) & 0xC0 != 0x80
        self._separable[_byte_pairs(pieces)] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring(texts, SPACE_SYMBOL, " ")
        prefixed = pc.binary_replace_slice(normalized, 0, 0, self._prefix)
        data, offsets = utf8(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(_byte_pairs(data))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_string_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flat(
            self._encode_distinct(segments.dictionary).take(segments.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _encode_distinct(self, segments: pa.Array) -> pa.Array:
        num_cached = len(self._segments)
        merged = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        new_ids = map(
            self._table.encode,
            merged.dictionary[num_cached:].to_numpy(zero_copy_only=False),
        )
        ids = pa.concat_arrays([self._ids, pa.array(new_ids, _TOKEN_IDS_TYPE)])
        if merged.dictionary.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._segments, self._ids = merged.dictionary, ids
        return ids.take(merged.indices[num_cached:])


class _Decoder:
    """Decodes slices of token id lists."""

    def __init__(self, model: PieceModel) -> None:
        # Each id has a second entry for the start of a text, with the dummy prefix space removed.
        initial_surfaces = list(model.surfaces)
        for token_id in model.ids.values() if model.adds_blank else ():
            initial_surfaces[token_id] = initial_surfaces[token_id].removeprefix(b" ")
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())
        self._visible = np.array([bool(surface) for surface in model.surfaces])
        # A character cannot span a control id, so map a following continuation byte to invalid 0xFF.
        self._interrupted = np.arange(len(model.surfaces))
        continuation_ids = [model.byte_ids[byte] for byte in range(0x80, 0xC0)]
        self._interrupted[continuation_ids] = model.byte_ids[0xFF]

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flat(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._visible):
            raise ValueError("an id lies outside the vocabulary")
        visible_indices = np.flatnonzero(self._visible.take(ids))
        ids = ids[visible_indices]
        offsets = np.searchsorted(visible_indices, offsets)
        follows_control = np.diff(visible_indices, prepend=-1) > 1
        ids[follows_control] = self._interrupted[ids[follows_control]]
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._visible)
        data, byte_offsets = utf8(self._surfaces.take(ids))
        raw = to_string_array(data, byte_offsets[offsets]).view(pa.binary())
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            )
            return pa.array([_UNDECODED_BYTE.sub("\ufffd", text) for text in escaped])


def _encode_batches(
    model: PieceModel, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    encoder = None
    for texts in batches:
        encoder = encoder or _Encoder(model)
        for row_slice in slice_texts(texts, _SLICE_BYTES):
            yield encoder(texts[row_slice])


def encode(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add each full text's token ``ids``, without BOS or EOS; null and empty texts yield none."""

    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(model, batches)

    return docs.withColumn(
        "ids", arrow_udf(encode_udf, "array<int>")(sanitize_text(text))
    )


def decode(df: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text of each list of token ids.

    Null lists, null ids and control ids produce no text, and each invalid UTF-8 byte is replaced
    with U+FFFD. An id outside the vocabulary raises an error.
    """

    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for id_lists in batches:
            for row_slice in slice_by_size(np.diff(flat(id_lists)[1]), _SLICE_IDS):
                yield decoder(id_lists[row_slice])

    return df.withColumn("decoded", arrow_udf(decode_udf, "string")(array_compact(ids)))


def round_trip(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one UDF to avoid sending ids to a second worker."""

    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for ids in _encode_batches(model, batches):
            yield pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    result = arrow_udf(round_trip_udf, "ids array<int>, decoded string")(
        sanitize_text(text)
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
