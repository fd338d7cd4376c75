"""Deduplicate passages by hashing sliding spans of sentences.

The first pass hashes every span and finds the first document in the corpus that contains it. The
second pass joins each document to its duplicate spans and removes the sentences they cover.
Spans are shuffled as 96-bit hashes, and the texts are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    isnotnull,
    struct,
    when,
)

from ledgerlens.llm.batches import (
    sizes_to_offsets,
    flat,
    segment_ids,
    to_string_array,
    slice_texts,
    utf8,
    sanitize_text,
)
from ledgerlens.llm.hashing import (
    MIX_MULTIPLIERS,
    hash_spans,
    is_space,
    mix64,
    find_runs,
)

_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
# These scripts have no spaces between sentences or words, so word counts are estimated from bytes.
_CJK_TERMINATORS = "。！？"
_BYTES_PER_UNSPACED_WORD = 12

# The text hash separates rows with duplicate or null keys, so no single task gets all their spans.
_DOC_KEY_COLUMNS = ["key", "text_hash"]


@dataclass(frozen=True)
class SpanConfig:
    """Span thresholds: a minimal run of at least ``sentences`` sentences and ``min_words`` words.

    Shorter runs repeat by chance. A run of ``long_words`` words qualifies at any sentence count.

    Transcripts and lists lack sentence terminators, so sentences over ``run_on_words`` words are
    split by content-defined chunking: in every window of ``clause_words`` words, the word with the
    minimum hash starts a new sentence. Duplicates are therefore split identically, and with the
    defaults any 50 consecutive words of such a sentence contain a complete span.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 25
    run_on_words: int = 50
    clause_words: int = 13


class _Spans:
    """Sentences and spans for a slice of texts, indexed across the whole slice."""

    def __init__(self, texts: pa.Array, rule: SpanConfig) -> None:
        self.data, self.bounds = data, offsets = utf8(texts)
        breaks = np.concatenate(
            [offsets, *(_find_char_ends(char, data) for char in _CJK_TERMINATORS)]
        )
        starts, ends = find_runs(~is_space(data), breaks)
        is_boundary = np.zeros(len(starts) + 1, bool)
        is_boundary[1:] = _IS_TERMINATOR[
            data[np.maximum(starts, ends - 1 - _IS_CLOSING_PUNCTUATION[data[ends - 1]])]
        ]
        is_boundary[
            np.searchsorted(
                starts, np.append(breaks, np.flatnonzero(data == ord("\n")))
            )
        ] = True
        word_hashes = hash_spans(data, starts, ends)
        is_boundary[_clause_starts(word_hashes, np.flatnonzero(is_boundary), rule)] = (
            True
        )
        sentence_offsets = np.flatnonzero(is_boundary)
        self.starts = starts[sentence_offsets[:-1]]
        self.ends = ends[sentence_offsets[1:] - 1]
        self.sentence_bounds = np.searchsorted(self.starts, offsets)
        self.text_of = segment_ids(self.sentence_bounds)

        word_offsets = sizes_to_offsets(
            np.maximum(1, (ends - starts) // _BYTES_PER_UNSPACED_WORD)
        )[sentence_offsets]
        self.first, self.stop = self._shortest_runs(word_offsets, rule)
        self.rows = self.text_of[self.first]
        self.hash, self.check = (
            _range_hashes(
                word_hashes,
                sentence_offsets[self.first],
                sentence_offsets[self.stop],
                base,
            )
            for base in MIX_MULTIPLIERS
        )

    def _shortest_runs(
        self, word_offsets: np.ndarray, rule: SpanConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the spans starting and ending at each sentence, covering any long enough passage."""
        idx = np.arange(len(word_offsets))
        min_bound, long_bound = (
            word_offsets.searchsorted(word_offsets + n)
            for n in (rule.min_words, rule.long_words)
        )
        forward_stops = np.minimum(
            np.maximum(idx + rule.sentences, min_bound), long_bound
        )
        min_bound, long_bound = (
            word_offsets.searchsorted(word_offsets - n, "right") - 1
            for n in (rule.min_words, rule.long_words)
        )
        backward_starts = np.maximum(
            np.minimum(idx - rule.sentences, min_bound), long_bound
        )
        backward_only = (backward_starts >= 0) & (forward_stops[backward_starts] != idx)
        starts = np.append(idx, backward_starts[backward_only])
        stops = np.append(forward_stops, idx[backward_only])
        rows = np.append(self.text_of, -1)
        within_text = (stops < len(word_offsets)) & (
            rows[starts] == rows.take(stops - 1, mode="clip")
        )
        order = np.argsort(starts[within_text], kind="stable")
        return starts[within_text][order], stops[within_text][order]

    def without(self, duplicates: pa.Array) -> pa.Array:
        """Remove ``duplicates`` and spans repeated in a text; return texts and sentence counts."""
        dup_hashes, dup_offsets = flat(duplicates)
        # Prepend the known duplicates so that even their first occurrence counts as a repeat.
        rows = np.append(segment_ids(dup_offsets), self.rows)
        is_duplicate = ~_is_first_occurrence(rows, np.append(dup_hashes, self.hash))[
            len(dup_hashes) :
        ]
        is_removed = _coverage_mask(
            self.first[is_duplicate], self.stop[is_duplicate], len(self.starts)
        )

        keep_mask = np.ones(len(self.data), bool)
        sizes = np.diff(self.bounds)
        for first, stop in zip(*find_runs(is_removed, self.sentence_bounds)):
            byte_start, byte_end = self._cut(first, stop)
            keep_mask[byte_start:byte_end] = False
            sizes[self.text_of[first]] -= byte_end - byte_start
        fields = {
            "text": to_string_array(self.data[keep_mask], sizes_to_offsets(sizes)),
            "n_sentences": np.diff(self.sentence_bounds),
            "n_removed_sentences": np.diff(
                sizes_to_offsets(is_removed)[self.sentence_bounds]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _cut(self, first: int, stop: int) -> tuple[int, int]:
        """Return the byte range of a sentence run plus one separator, preserving a line break."""
        row = self.text_of[first]
        is_prefix = first == self.sentence_bounds[row]
        is_suffix = stop == self.sentence_bounds[row + 1]
        if is_prefix and is_suffix:
            return self.bounds[row], self.bounds[row + 1]
        if (
            is_suffix
            or not is_prefix
            and ord("\n") in self.data[self.ends[stop - 1] : self.starts[stop]]
        ):
            return self.ends[first - 1], self.ends[stop - 1]
        return self.starts[first], self.starts[stop]


def _find_char_ends(character: str, data: np.ndarray) -> np.ndarray:
    lead_byte, *continuation_bytes = character.encode()
    positions = np.flatnonzero(data == lead_byte) + 1
    for byte in continuation_bytes:
        positions = positions[data[positions] == byte] + 1
    return positions


def _clause_starts(
    hashes: np.ndarray, sentence_offsets: np.ndarray, rule: SpanConfig
) -> np.ndarray:
    """Return the index of the first minimum-hash word in each window within a run-on sentence."""
    sizes = np.diff(sentence_offsets)
    counts = np.maximum(0, sizes - rule.clause_words + 1) * (sizes > rule.run_on_words)
    offsets = sizes_to_offsets(counts)
    min_idx = windows = np.arange(offsets[-1]) + np.repeat(
        (sentence_offsets - offsets)[:-1], counts
    )
    for shift in range(1, rule.clause_words):
        min_idx = np.where(
            hashes[windows + shift] < hashes[min_idx], windows + shift, min_idx
        )
    return min_idx


def _is_first_occurrence(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each (row, hash) pair."""
    mask = np.zeros(len(rows), bool)
    mask[
        np.unique(
            hashes + mix64(rows.view(np.uint64)).view(np.int64), return_index=True
        )[1]
    ] = True
    return mask


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return deltas.cumsum()[:size] > 0


def _range_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: np.uint64
) -> np.ndarray:
    """Compute a polynomial hash of each ``values[start:stop]`` using prefix sums."""
    powers = np.full(len(values), base).cumprod()
    sums = np.append(np.uint64(0), (values * powers).cumsum())
    # Shift each range to the end of the array, then to the start, so hashes ignore position.
    inverse_power = np.uint64(pow(int(base), -len(values), 2**64))
    return ((sums[stops] - sums[starts]) * powers[::-1][starts] * inverse_power).view(
        np.int64
    )


def _distinct_spans(batch: pa.RecordBatch, rule: SpanConfig) -> pa.RecordBatch:
    """Deduplicate the batch's rows and return the distinct spans of each text."""
    grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
    batch, chunks = pa.concat_batches(grouped.aggregate([]).to_batches()), []
    for row_slice in slice_texts(batch["text"]):
        spans = _Spans(batch["text"][row_slice], rule)
        is_first = _is_first_occurrence(spans.rows, spans.hash)
        chunks.append(
            (
                spans.rows[is_first] + row_slice.start,
                spans.hash[is_first],
                spans.check[is_first] >> 32,
            )
        )
    rows, hashes, checksums = map(np.concatenate, zip(*chunks))
    hash_cols = {"hash": hashes, "check": checksums.astype("i4")}
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _DOC_KEY_COLUMNS} | hash_cols
    )


def _flag_known_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a ``beaten`` column flagging spans known to occur with a smaller key in this task.

    The minimum-key row of each duplicated span is carried over to the next batch. This tracks
    frequent spans across the whole task while keeping the state bounded by the batch size.
    """
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([batch, *carryover])
        ranks = pc.rank(combined["key"], tiebreaker="dense").to_numpy()
        encoded = pc.bit_wise_xor(
            combined["hash"], combined["check"]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_ranks = np.full(len(encoded.dictionary), len(combined), ranks.dtype)
        np.minimum.at(min_ranks, codes, ranks)
        is_duplicate = ranks > min_ranks[codes]
        min_key_rows = np.empty(len(min_ranks), np.int64)
        min_key_rows[codes[~is_duplicate]] = np.flatnonzero(~is_duplicate)
        carryover = [combined.take(np.unique(min_key_rows[codes[is_duplicate]]))]
        yield batch.append_column("beaten", pa.array(is_duplicate[: len(batch)]))


def _find_duplicate_spans(texts_df: DataFrame, rule: SpanConfig) -> DataFrame:
    """For each text, collect into ``lost`` the span hashes that also occur with a smaller key."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _flag_known_duplicates(
            _distinct_spans(batch, rule) for batch in batches if len(batch)
        )

    key_ddl = texts_df.select(*_DOC_KEY_COLUMNS).schema.toNullable().toDDL()
    spans_df = texts_df.mapInArrow(
        extract_spans, f"{key_ddl}, hash long, check int, beaten boolean"
    )
    # Salt known duplicates with their key to avoid skew. However frequent a passage is, only
    # keys that were a local minimum within a task share a window partition.
    span_window = Window.partitionBy("hash", "check", when(col("beaten"), col("key")))
    return (
        spans_df.withColumn("first_key", F.min("key").over(span_window))
        .filter(col("beaten") | (col("key") > col("first_key")))
        .groupBy(*_DOC_KEY_COLUMNS)
        .agg(collect_set("hash").alias("lost"))
    )


def remove_repeated_spans(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    rule: SpanConfig = SpanConfig(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the sentences covered by duplicate spans, keeping each span's first occurrence.

    Occurrences are ordered by key, then by position in the text. Spans match if their words match.
    A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``.
    ``n_sentences`` and ``n_removed_sentences`` are added or replaced; other columns are unchanged.

    Texts without duplicates, including null and empty ones, are unchanged. A fully duplicated text
    becomes empty, or is dropped if ``drop_emptied`` is set. Rows that share a key count as one
    document and are not deduplicated against each other. A row with a null key is deduplicated
    only against itself.
    """
    keyed_df = docs.select(
        struct("*"), key_col, F.hash(text_col), sanitize_text(text_col)
    )
    keyed_df = keyed_df.toDF("row", *_DOC_KEY_COLUMNS, "text")
    duplicates_df = _find_duplicate_spans(
        keyed_df.drop("row").filter(isnotnull("key")), rule
    )

    def remove_spans(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        chunks = (
            _Spans(texts[rows], rule).without(hashes[rows])
            for rows in slice_texts(texts)
        )
        return pa.concat_arrays(list(chunks))

    original_text = col("row")[text_col]
    joined_df = keyed_df.drop("text").join(duplicates_df, _DOC_KEY_COLUMNS, "left")
    return_type = "text string, n_sentences long, n_removed_sentences long"
    results = array(
        arrow_udf(remove_spans, return_type)(sanitize_text(original_text), "lost")
    )
    if drop_emptied:
        # Filter the array, because a row filter would make Spark evaluate the UDF twice.
        results = F.filter(results, lambda x: (x.text != "") | (x.n_sentences == 0))
    joined_df = joined_df.select("row", explode(results).alias("cleaned"))
    cleaned = col("cleaned")
    updated_cols = {
        text_col.lower(): when(original_text.isNotNull(), cleaned["text"]).alias(
            text_col
        ),
        **{
            name: cleaned[name].alias(name)
            for name in ("n_sentences", "n_removed_sentences")
        },
    }
    columns = [
        updated_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in docs.columns
    ]
    return joined_df.select(*columns, *updated_cols.values())
