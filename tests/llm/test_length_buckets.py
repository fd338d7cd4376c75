"""Tests for bucket boundaries, using a brute-force reference, and for batch plan invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.length_buckets import optimal_boundaries, plan_batches
from ledgerlens.scratch import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def make_lengths_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, n_tokens long")
    )


def padded_size(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_boundaries_minimise_padding(histogram, num_buckets):
    boundaries = optimal_boundaries(histogram, num_buckets)
    candidates = combinations(histogram, min(num_buckets - 1, len(histogram)))
    min_padded_size = min(
        padded_size(histogram, [*candidate, max(histogram)]) for candidate in candidates
    )
    assert len(boundaries) <= num_buckets and boundaries == sorted(boundaries)
    assert padded_size(histogram, boundaries) == min_padded_size


def test_assigns_each_token_once_and_fills_batches_regardless_of_partitioning(
    spark, request
):
    rng = random.Random(0)
    rows = [(doc_id, rng.choice([7, rng.randint(1, 250)])) for doc_id in range(900)]
    rows += [(None, 5), (None, 5), (3, 7), (3, 7), (901, 100), (902, 30_001)]
    options = {"max_length": 100, "buckets": 4, "token_budget": 450}
    plan = collect_rows(plan_batches(make_lengths_df(spark, rows), **options))

    expected = [
        (doc_id, offset, min(100, n - offset))
        for doc_id, n in rows
        for offset in range(0, n, 100)
    ]
    assert_same_rows([row[:3] for row in plan], expected)
    boundaries = optimal_boundaries(Counter(row[2] for row in plan), 4)
    batches = defaultdict(list)
    for _, _, num_tokens, bucket, padded_length, batch_id, slot in plan:
        assert (
            padded_length
            == boundaries[bucket]
            == min(b for b in boundaries if b >= num_tokens)
        )
        batches[batch_id, padded_length].append(slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 450
        )
        assert (
            len(slots) == 450 // padded_length
            or (batch_id + 1, padded_length) not in batches
        )

    request.getfixturevalue("as_if_large")
    assert_same_rows(
        plan_batches(make_lengths_df(spark, rows[::-1]).repartition(5), **options), plan
    )


def test_documents_without_tokens_are_not_batched(spark):
    plan_df = plan_batches(make_lengths_df(spark, [(1, 0), (2, None), (3, -4)]))
    assert_same_rows(
        plan_df, [(doc_id, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)]
    )
    assert collect_rows(plan_batches(make_lengths_df(spark, []))) == []


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="budget"):
        plan_batches(make_lengths_df(spark, []), max_length=10, token_budget=9)
