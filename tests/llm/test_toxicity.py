"""Tests for the toxicity model on held-out rows. All insults and group names are fictional."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import desc

from ledgerlens.llm import factorization, queries
from ledgerlens.llm.inputs import read
from ledgerlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from ledgerlens.scratch import create_literal_df
from tests.exact_models import pairwise_auc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_rows


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [(i, generate_text(i, 30) + " snorkwit" * (i % 4 == 0)) for i in range(200)]
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (4, 1), (999, 1)]
    docs = documents(spark, [*texts, texts[0], (None, "x"), (3, None)])
    return fit_toxicity(docs, make_labels_df(spark, labels + edge_case_labels))


def test_linear_time_log_odds_match_explicit_pairwise_sum():
    parameters = np.random.default_rng(0).normal(size=(5, 4))
    pairwise_sum = sum(
        parameters[i, 1:] @ parameters[j, 1:] for i in range(5) for j in range(i)
    )
    term_sums = factorization.log_odds_terms(parameters).sum(axis=0, keepdims=True)
    assert factorization.log_odds(2, term_sums) == pytest.approx(
        2 + parameters[:, 0].sum() + pairwise_sum
    )


def test_learns_interactions_when_no_single_term_is_predictive(spark):
    rng = random.Random(0)
    filler = generate_text(0, 60).split()
    rows = []
    for i in range(1_000):
        verb = rng.choice(["ban", "feed"])
        target = rng.choice(["glorbs", "germs"])
        is_toxic = (verb == "ban") == (target == "glorbs")
        rows.append(
            (i, " ".join([verb, *rng.sample(filler, 10), target]), int(is_toxic))
        )
    docs = create_literal_df(spark, rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, docs.filter("doc_id < 800")))
    assert scored.filter("doc_id >= 800 AND predicted != toxic").count() <= 4


def test_detects_insult_in_spelling_variants_and_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 150_000)
    texts = [
        long_text,
        f"{long_text} snorkwit",
        "“SNORKWIT”!",
        "you snorkwits",
        "a kind word",
    ]
    scored = score_toxicity(documents(spark, enumerate(texts)), model).orderBy("doc_id")
    assert collect_rows(scored.select("predicted")) == [(0,), (1,), (1,), (1,), (0,)]


def test_distinguishes_frequent_from_incidental_use_of_word_stem(spark):
    rng = random.Random(0)
    filler = generate_text(0, 300).split()
    rows = []
    for i in range(400):
        num_words = rng.choice([100, 400, 2_000])
        is_toxic = i % 4 == 0
        num_variants = num_words // 40 if is_toxic else 1 + num_words // 700
        variants = [
            f"snork{generate_text((i << 8) + j, 1)}" for j in range(num_variants)
        ]
        rows.append(
            (i, " ".join(rng.choices(filler, k=num_words) + variants), int(is_toxic))
        )
    docs = create_literal_df(spark, rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, docs.filter("doc_id < 300")))
    assert scored.filter("doc_id >= 300 AND predicted != toxic").isEmpty()


def test_edge_case_and_duplicate_rows_are_scored_and_retained(spark, model):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    assert (
        score_toxicity(docs, model).filter("score BETWEEN 0 AND 0.3").count()
        == docs.count()
    )
    non_toxic_df = drop_toxic(docs.union(documents(spark, [(1, "snorkwit")])), model)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (docs.columns, docs.count())
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_missing_class_gives_constant_score_and_drops_no_rows(spark, labels, score):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(docs, make_labels_df(spark, labels))
    assert collect_rows(score_toxicity(docs, model).select("score")) == [(score,)] * 2
    assert drop_toxic(docs, model).count() == 2


def test_two_examples_without_shared_terms_score_one_half(spark):
    docs = documents(spark, [(1, "this"), (2, "")])
    scored = score_toxicity(
        docs, fit_toxicity(docs, make_labels_df(spark, [(1, 1), (2, 0)]))
    )
    assert collect_rows(scored.select("score")) == [(pytest.approx(0.5, abs=0.01),)] * 2


def test_held_out_auc_is_high_without_label_leakage(spark, sample_dir):
    result = queries.toxicity_scores(spark, sample_dir)
    assert "Exchange" not in physical_plan(result)
    rows = collect_rows(result)
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            zlib.crc32(b"%d" % doc_id) % 4 == 2,
            score >= 0.3,
        )
    eval_rows = [
        (score, labels[doc_id])
        for doc_id, held_out, score, _ in rows
        if held_out and doc_id in labels
    ]
    assert pairwise_auc(*np.array(eval_rows).T) > 0.85

    train_labels = (
        read(spark, sample_dir, "labels").filter(~queries.held_out()).repartition(5)
    )
    docs = read(spark, sample_dir, "documents").orderBy(desc("doc_id"))
    refit_scores = collect_rows(
        score_toxicity(docs, fit_toxicity(docs, train_labels)).select("doc_id", "score")
    )
    assert dict(refit_scores) == pytest.approx(
        {doc_id: score for doc_id, _, score, _ in rows}
    )
