"""Toxicity scoring with a factorization machine over the hashed terms of full documents.

In addition to per-term weights, the model learns pairwise term interactions, such as an insult
co-occurring with the name of a group. It is trained on a bounded sample; scoring is a single pass
with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    ln,
    when,
    xxhash64,
)

from ledgerlens.llm import factorization
from ledgerlens.llm.batches import (
    segment_ids,
    apply_text_kernel,
    slice_texts,
    utf8,
    sanitize_text,
)
from ledgerlens.llm.factorization import TrainingConfig
from ledgerlens.llm.hashing import hash_spans, find_runs
from ledgerlens.llm.min_max_hash import SimilarityConfig
from ledgerlens.scratch import stash

TOXICITY_THRESHOLD = 0.3

_IS_TERM_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# Lead bytes and sequence lengths of the UTF-8 ranges containing punctuation, symbols and emoji.
_SYMBOL_RANGES = {0xC2: 2, 0xE2: 3, 0xF0: 4}
_STEM_BYTES = (4, 5, 6, 7)
_WORDS_PER_STRESSED_TERM = 200
# A term hash and its text index are packed into one integer. The lowest bit of the hash flags a
# stressed (frequently repeated) term.
_TERM_BITS = 38
_COUNT_SLICE_BYTES = 4 * 1024 * 1024


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term hash) pairs as two arrays.

    Terms are lowercased alphanumeric tokens, plus their prefixes as approximate stems. A term that
    repeats frequently relative to the text's length also emits a "stressed" variant. This
    distinguishes heavy use of a word or stem from incidental occurrences in a long text.
    """
    data, offsets = utf8(pc.utf8_lower(texts))
    token_mask = _IS_TERM_BYTE.take(data)
    for lead_byte, length in _SYMBOL_RANGES.items():
        token_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    starts, ends = find_runs(token_mask, offsets)
    offsets = np.searchsorted(starts, offsets)
    rows = [segment_ids(offsets)]
    hashes = [hash_spans(data, starts, ends)]
    for size in _STEM_BYTES:
        long_tokens = np.flatnonzero(ends - starts > size)
        rows.append(rows[0][long_tokens])
        hashes.append(hash_spans(data, starts[long_tokens], starts[long_tokens] + size))
    base_terms = np.concatenate(hashes).view(np.int64) & (2**_TERM_BITS - 2)
    pairs, counts = np.unique(
        np.concatenate(rows) << _TERM_BITS | base_terms, return_counts=True
    )
    min_counts = np.maximum(2, np.diff(offsets) / _WORDS_PER_STRESSED_TERM)
    pairs = np.append(pairs, pairs[counts >= min_counts[pairs >> _TERM_BITS]] | 1)
    return pairs >> _TERM_BITS, pairs & (2**_TERM_BITS - 1)


def _match_vocabulary(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, vocabulary index) pairs for in-vocabulary terms."""
    rows, terms = _extract_terms(texts)
    term_indices = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return rows[term_indices >= 0], term_indices[term_indices >= 0]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: a bias and one ``parameters`` row (weight, then factors) per hashed term."""

    bias: float
    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    parameters: np.ndarray = field(default_factory=lambda: np.zeros((0, 1)))

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability. Null and empty texts are scored on the bias alone."""
        return apply_text_kernel(self._probabilities, "double", text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        rows, term_indices = _match_vocabulary(texts, self.terms)
        columns = factorization.log_odds_terms(self.parameters)[term_indices].T
        sums = np.column_stack(
            [np.bincount(rows, column, len(texts)) for column in columns]
        )
        return pa.array(factorization.sigmoid(factorization.log_odds(self.bias, sums)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 50_000,
    max_terms: int = 2_048,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` labelled documents, sampled by key hash.

    Spark counts the sample's terms and selects a vocabulary of up to ``max_terms``. The optimiser
    stores one bit per example and term, so its memory use is independent of text length.

    Labels other than 0 and 1, null keys and labels without a document are ignored. A key with both
    labels is treated as toxic. Duplicate texts count once. If only one class remains, the model
    always predicts that class; with no examples, every score is 0.
    """
    examples = stash(
        _sample_examples(docs, labels, key, text, label, max_examples)
    ).frame
    num_examples, num_toxic = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_toxic in (0, num_examples):
        return ToxicityModel(np.inf if num_toxic else -np.inf)
    vocabulary = _select_vocabulary(
        examples, num_toxic, num_examples - num_toxic, max_terms
    )

    def encode_bitmaps(texts: pa.Array) -> pa.Array:
        has_term = np.zeros((len(texts), len(vocabulary)), bool)
        has_term[_match_vocabulary(texts, vocabulary)] = True
        return pa.array(
            [row.tobytes() for row in np.packbits(has_term, axis=1)], pa.binary()
        )

    encoded_df = examples.select(
        "label", apply_text_kernel(encode_bitmaps, "binary", "text").alias("bits")
    )
    rows = sorted(encoded_df.collect())
    bits = np.array([np.frombuffer(row.bits, np.uint8) for row in rows])
    targets = np.array([row.label for row in rows])
    bias, parameters = factorization.fit(bits, len(vocabulary), targets, config)
    is_nonzero = parameters.any(axis=1)
    return ToxicityModel(
        bias, vocabulary[is_nonzero], parameters[is_nonzero].astype(float)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int
) -> DataFrame:
    """Return ``label`` and ``text`` for a deduplicated sample of up to ``limit`` documents."""
    sampled_labels = (
        labels.select(
            col(key).alias("key"), col(label).try_cast("double").alias("label")
        )
        .filter(isnotnull("key") & col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("key"), "key")
        .limit(limit)
    )
    texts = (
        docs.select(col(key).alias("key"), sanitize_text(text).alias("text"))
        .join(broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.max("text").alias("text"))
    )
    # Deduplicate on the minimum shingle hash, which duplicates and most near-duplicates share.
    # Otherwise every rare word in a duplicated toxic text would look like a toxicity signal.
    minhash_df = texts.withColumn(
        "sketch", array_min(SimilarityConfig().shingles("text"))
    )
    return (
        minhash_df.groupBy("label", "sketch")
        .agg(F.min("text").alias("text"))
        .drop("sketch")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"], _COUNT_SLICE_BYTES):
            rows, terms = _extract_terms(batch["text"][chunk])
            pairs = pa.table({"term": terms, "label": batch["label"][chunk].take(rows)})
            grouped = pairs.group_by("term", use_threads=False)
            counts = grouped.aggregate([("label", "sum"), ("label", "count")])
            yield from counts.rename_columns(["term", "toxic", "texts"]).to_batches()


def _select_vocabulary(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> np.ndarray:
    """Select the top terms by information gain, plus frequent terms for pairwise interactions."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term long, toxic long, texts long"
    )
    totals = (F.sum(name).alias(name) for name in ("toxic", "texts"))
    counts = stash(
        partial_counts.groupBy("term").agg(*totals).filter(col("texts") > 1)
    ).frame

    def log_likelihood(*cells: Column) -> Column:
        return sum(
            when(cell > 0, cell * ln(cell / sum(cells))).otherwise(0) for cell in cells
        )

    toxic_freq = col("toxic")
    clean_freq = col("texts") - col("toxic")
    gain = log_likelihood(toxic_freq, clean_freq) + log_likelihood(
        num_toxic - toxic_freq, num_clean - clean_freq
    )
    frequent_terms = counts.orderBy(desc("texts"), "term").limit(limit // 4)
    informative_terms = counts.orderBy(gain.desc(), "term").limit(limit - limit // 4)
    return np.unique(
        frequent_terms.union(informative_terms).toArrow()["term"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 when the score is at least ``threshold``.

    Duplicate rows are preserved. Existing columns with these names are overwritten.
    """
    scored_df = docs.withColumn("score", model.score(text))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving the schema unchanged.

    Texts that score no higher than the empty text are always kept. This avoids dropping them when
    the labels were so sparse or imbalanced that the bias alone reaches the threshold.
    """
    baseline_score = float(factorization.sigmoid(model.bias)) + 1e-9
    return docs.filter(model.score(text) < max(threshold, baseline_score))
