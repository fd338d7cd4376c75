"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import queries, queries_sql
from ledgerlens.llm.min_max_hash import SimilarityConfig
from ledgerlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ledgerlens.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_rows


def brute_force_near_duplicates(rows, shingle_size):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[i : i + shingle_size]) for i in starts}

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    config = SimilarityConfig(words=1)
    match_rates = []
    for seed in range(200):
        words = [f"{seed}-{i}" for i in range(100)]
        shingles, offsets = config.shingle_sets(
            pa.array(map(" ".join, [words[:80], words[20:]]))
        )
        signatures = config.signatures(shingles, offsets[:-1])
        match_rates.append(
            (signatures[:, 0] == signatures[:, 1]).reshape(2, -1).mean(axis=1)
        )
    assert np.mean(match_rates, axis=0) == pytest.approx([0.6, 0.6], abs=0.015)


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    chain = generate_text("chain", 500).split()
    at_threshold = generate_text("edge", 104).split()
    below_threshold = generate_text("under", 104).split()
    long_text = generate_text("long", 300_000)
    texts = [
        *(" ".join(chain[i : i + 104]) for i in range(0, 390, 10)),
        *map(
            " ".join,
            [at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]],
        ),
        *[
            "ONE",
            "one two",
            "one  TWO\n",
            "É",
            "é",
            long_text,
            f"{long_text} more",
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)),
        brute_force_near_duplicates(rows, 5),
    )


def test_splitting_large_buckets_into_blocks_preserves_groups(spark, as_if_large):
    rng = random.Random(0)
    base_text = generate_text("base", 120)
    shared_prefix = generate_text("quoted", 90)
    texts = [base_text] * 60 + [
        apply_random_edits(base_text, rng.randint(1, 6), rng) for _ in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_text(i, rng.randint(5, 40))}" for i in range(80)
    ]
    texts += [apply_random_edits(text, 2, rng) for text in texts[60::3]]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(words=4), block_shingles=6_000
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 4))


def test_keeps_one_row_per_group_with_null_or_duplicate_keys(spark):
    text_a, text_b, text_c = (generate_text(i, 60) for i in range(3))
    expected = [
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (8, ""),
        (8, ""),
        (None, None),
    ]
    duplicates = [(5, text_a), (None, text_a), (6, f"{text_b} more"), (None, text_c)]
    docs_df = documents(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_preserves_map_columns_with_heavily_duplicated_row(spark, as_if_large):
    distinct_rows = [(i, generate_text(i, 60)) for i in range(20)]
    docs_df = documents(spark, distinct_rows + distinct_rows[:1] * 40)
    deduplicated_df = drop_near_duplicates(
        docs_df.selectExpr("*", "map('id', doc_id) AS `meta.data`")
    )
    assert_same_rows(
        deduplicated_df.selectExpr("`meta.data`['id']", "text"), distinct_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []


def test_sample_matches_reference_sql_despite_shuffle_output_loss(
    spark, sample_dir, losses
):
    db = duckdb.connect()
    db.read_parquet(table_path(sample_dir, "documents")).create_view("documents")
    expected = db.sql(queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
    assert losses
