"""Tests for URL rule matching and the regression model on unseen hosts. All URLs are fictional."""

import pytest

from ledgerlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from ledgerlens.scratch import create_literal_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows

RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "a.test", "/xy"),
    UrlRule(BLOCK, "b.a.test", "/"),
]
LABELLED_URL_SCHEMA = "url string, blocked int"


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string")
    )


def generate_labelled_urls(seed):
    names = generate_text(seed, 200, 999).split()
    topics = ["garden", "casino", "library", "pills"]
    return [
        (f"http://{name}{topics[i % 4]}.test/{i}", i % 2)
        for i, name in enumerate(names)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, 0), ("http://casino.test", None), ("http://casino.test", 5)]
    return fit_url_model(
        with_conflicting_columns(
            create_literal_df(
                spark, generate_labelled_urls(0) + invalid_rows, LABELLED_URL_SCHEMA
            )
        ),
        features=4_096,
    )


def test_classifies_unseen_hosts_by_keywords(spark, model):
    held_out = [(blocked, url) for url, blocked in generate_labelled_urls(1)]
    classified_df = classify_urls(make_pages_df(spark, held_out), model)
    assert set(collect_rows(classified_df.select("page_id", "verdict"))) == {
        (0, ALLOW),
        (1, BLOCK),
    }
    assert "Exchange" not in physical_plan(
        classified_df
    ) and "Python" not in physical_plan(classified_df)


def test_longest_matching_rule_takes_precedence_over_model(spark, model):
    long_path = "/" + "é" * 200_000
    cases = {
        "http://casino.ORG/": ("casino.org", "/", "org/", ALLOW),
        "http://casino.org": ("casino.org", "", None, BLOCK),
        "http://m.Example.org/es/1?to=/x#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://b.a.test/xy": ("b.a.test", "/xy", "b.a.test/", BLOCK),
        "x://GARDENÉ.test?u=http://casino.org/": ("gardenÉ.test", "", None, ALLOW),
        "://org/a\nb#/c": ("org", "/a\nb", "org/", ALLOW),
        f"http://org{long_path}": ("org", long_path, "org/", ALLOW),
        "casino.org/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        make_pages_df(spark, [(None, url) for url in cases] * 2), model, RULES
    )
    assert_same_rows(
        classified_df.drop("block_score"), [(None, *row) for row in cases.values()] * 2
    )
    assert collect_rows(classify_urls(make_pages_df(spark, []), model, RULES)) == []


@pytest.mark.parametrize("rows", [[], [("http://a.test", 1)]])
def test_fit_requires_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both allowed and blocked"):
        fit_url_model(create_literal_df(spark, rows, LABELLED_URL_SCHEMA))
