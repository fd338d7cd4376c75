"""Tests for span deduplication using explicit cases and a brute-force word-level reference."""

import random
import re
from itertools import pairwise

import pyarrow as pa
from pyspark.sql.functions import size

from ledgerlens.llm import queries
from ledgerlens.llm.batches import utf8
from ledgerlens.llm.hashing import hash_spans
from ledgerlens.llm.sentence_spans import (
    SpanConfig,
    _distinct_spans,
    _find_duplicate_spans,
    _flag_known_duplicates,
    remove_repeated_spans,
)
from ledgerlens.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_same_rows, collect_rows

PASSAGE = generate_text("passage", 56)


def split_sentences(words, config):
    if len(words) <= config.run_on_words:
        return [words] if words else []
    data, offsets = utf8(pa.array(words))
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    positions = range(len(words))
    windows = (positions[i : i + config.clause_words] for i in positions)
    split_points = {
        min(window, key=hashes.item)
        for window in windows
        if len(window) == config.clause_words
    }
    return [
        words[start:stop]
        for start, stop in pairwise(sorted({0, *split_points, len(words)}))
    ]


def brute_force_span_dedup(rows, config):
    """Return each document's remaining words, total sentence count and removed sentence count."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        parts = re.split(
            r"""\n|(?<=[.!?])\s|(?<=[.!?]["')\]])\s""", text or "", flags=re.ASCII
        )
        sentences = [
            words
            for part in parts
            for words in split_sentences(part.encode().split(), config)
        ]

        def is_eligible_span(start, stop):
            word_count = sum(map(len, sentences[start:stop]))
            has_enough_sentences = stop - start >= config.sentences
            return (
                word_count >= config.long_words
                or has_enough_sentences
                and word_count >= config.min_words
            )

        num_sentences, spans, removed = len(sentences), set(), set()
        for i in range(num_sentences + 1):
            spans.add(
                next(
                    (
                        (i, j)
                        for j in range(i, num_sentences + 1)
                        if is_eligible_span(i, j)
                    ),
                    None,
                )
            )
            spans.add(
                next(((j, i) for j in range(i, -1, -1) if is_eligible_span(j, i)), None)
            )
        for start, stop in sorted(spans - {None}):
            words = tuple(
                word for sentence in sentences[start:stop] for word in sentence
            )
            removed.update(range(start, stop) if words in seen else ())
            seen.add(words)
        remaining_words = [
            word
            for i in range(num_sentences)
            if i not in removed
            for word in sentences[i]
        ]
        results[doc_id] = remaining_words, num_sentences, len(removed)
    return results


def outcome(result):
    rows = collect_rows(
        result.select("doc_id", "text", "n_sentences", "n_removed_sentences")
    )
    return {
        doc_id: ((text or "").encode().split(), *counts)
        for doc_id, text, *counts in rows
    }


def test_keeps_first_occurrence_and_preserves_line_breaks(spark):
    cjk_text = "".join(chr(0x4E00 + i) + "。" * (i % 40 == 39) for i in range(160))
    cases = [
        (f"First. {PASSAGE}", f"First. {PASSAGE}"),
        (f"Before. {PASSAGE} After.", "Before. After."),
        (f"Above. {PASSAGE}\nBelow.", "Above.\nBelow."),
        (f"Heading\n{PASSAGE} Rest.", "Heading\nRest."),
        (f"{PASSAGE}  End", "End"),
        (f"Start.\n{PASSAGE}\n", "Start.\n"),
        (f" {PASSAGE.replace(' ', '  ')} ", ""),
        ("Yes. No. Yes. No. Yes. No.", "Yes. No. Yes. No. Yes. No."),
        (f"{generate_text(1, 200_000)} {PASSAGE}", generate_text(1, 200_000)),
        (
            f"{generate_text(2, 32)} Again. {generate_text(2, 32)}",
            f"{generate_text(2, 32)} Again.",
        ),
        (cjk_text, cjk_text),
        (f"前。{cjk_text}後。", "前。後。"),
    ]
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    expected = [
        (i, expected_text, "extra") for i, (_, expected_text) in enumerate(cases)
    ]
    assert_same_rows(
        remove_repeated_spans(docs).select("doc_id", "text", "key"), expected
    )
    non_empty_df = remove_repeated_spans(docs, drop_emptied=True).select(
        "doc_id", "text", "key"
    )
    assert_same_rows(non_empty_df, [row for row in expected if row[1]])


def test_detects_duplicates_over_fifty_words_in_unpunctuated_text(spark):
    def generate_words(prefix, num_words):
        return [f"{prefix}-{i}" for i in range(num_words)]

    rows, unique_words = [], {}
    for i in range(200):
        passage = generate_words(f"shared{i}", 51 + i % 2 * 300)
        for doc_id in (i, 1_000 + i):
            before = generate_words(f"a{doc_id}", doc_id % 37)
            after = generate_words(f"z{doc_id}", doc_id % 29)
            rows.append((doc_id, " ".join(before + passage + after)))
            unique_words[doc_id] = before + after
    deduped_texts = dict(
        collect_rows(
            remove_repeated_spans(documents(spark, rows)).select("doc_id", "text")
        )
    )
    for doc_id, text in rows:
        if doc_id < 1_000:
            assert deduped_texts[doc_id] == text
        else:
            assert [
                word for word in deduped_texts[doc_id].split() if "shared" not in word
            ] == unique_words[doc_id]
            assert deduped_texts[doc_id].count("shared") <= 25


def test_edge_case_texts_and_rows_with_null_or_duplicate_keys_are_unchanged(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (99, PASSAGE),
        (99, PASSAGE),
        (None, PASSAGE),
        (None, None),
    ]
    for input_rows in (rows, []):
        result = remove_repeated_spans(documents(spark, input_rows), drop_emptied=True)
        assert_same_rows(result.select("doc_id", "text"), input_rows)


def test_duplicate_spans_are_not_aggregated_across_rows_with_same_key(spark):
    originals = [(i, generate_text(i, 40)) for i in range(150)]
    docs = documents(spark, originals + [(999, text) for _, text in originals])
    duplicates_df = _find_duplicate_spans(
        docs.selectExpr("doc_id key", "hash(text) text_hash", "text"), SpanConfig()
    )
    assert collect_rows(duplicates_df.select("key", size("lost"))) == [(999, 3)] * len(
        originals
    )
    deduped_df = remove_repeated_spans(docs, drop_emptied=True)
    assert_same_rows(deduped_df.select("doc_id", "text"), originals)


def test_flags_all_but_running_minimum_key_as_duplicates_within_task():
    def make_span_batch(keys, text=generate_text("one span", 24)):
        rows = [{"key": key, "text_hash": 0, "text": text} for key in keys]
        return _distinct_spans(pa.RecordBatch.from_pylist(rows), SpanConfig())

    batches = [
        *map(make_span_batch, ([7, 5, 5, 5, 9], [8, 6], [10], [3, 4], [11])),
        make_span_batch([0], "No span."),
    ]
    result = (
        pa.Table.from_batches(_flag_known_duplicates(batches))
        .sort_by("key")
        .to_pylist()
    )
    assert [row["key"] for row in result] == list(range(3, 12))
    assert [row["key"] for row in result if not row["beaten"]] == [3, 5]


def test_heavily_overlapping_texts_match_brute_force(spark):
    rng = random.Random(0)
    config = SpanConfig(sentences=2, min_words=7, long_words=10)
    pool = [
        generate_text(i, 1 + i % 11, 99) + rng.choice([". ", "!) ", "\n", "? "])
        for i in range(25)
    ]
    rows = [(i, "".join(rng.choices(pool, k=rng.randrange(12)))) for i in range(400)]
    result = remove_repeated_spans(documents(spark, rows), rule=config)
    assert outcome(result) == brute_force_span_dedup(rows, config)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 1_000}
    ):
        assert outcome(result) == brute_force_span_dedup(rows, config)


def test_run_on_sentences_match_brute_force(spark):
    rng = random.Random(1)
    config = SpanConfig(2, 7, 10, run_on_words=9, clause_words=4)
    pool = [
        generate_text(i, 1 + i % 11, 99) + rng.choice([" ", " ", " ", ". "])
        for i in range(25)
    ]
    pool.append("la " * 12)
    rows = [(i, "".join(rng.choices(pool, k=rng.randrange(12)))) for i in range(400)]
    result = remove_repeated_spans(documents(spark, rows), rule=config)
    assert outcome(result) == brute_force_span_dedup(rows, config)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_span_dedup(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), SpanConfig()
    )
    assert outcome(queries.span_deduplicated_texts(spark, sample_dir)) == expected
