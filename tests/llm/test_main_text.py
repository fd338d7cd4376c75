"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import html
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, replace

from ledgerlens.llm import main_text, queries, rice
from ledgerlens.llm.batches import sizes_to_offsets
from ledgerlens.llm.main_text import extract_main_text
from ledgerlens.llm.suffix_array import (
    count_pages,
    count_substrings,
    max_page_frequencies,
    sort_suffixes,
)
from ledgerlens.scratch import create_literal_df
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.llm.sites import STYLES, generate_site
from tests.support import assert_same_rows, collect_rows

TOP, BOTTOM, PLEA = (generate_text(name, 14) for name in ("top", "bottom", "plea"))


def assert_extracted(spark, cases, url="http://site.test/{}", **options):
    rows = [(i, url.format(i), page) for i, (page, _) in enumerate(cases)]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )
    expected = [
        (i, url.format(i), text, len(text)) for i, (_, text) in enumerate(cases)
    ]
    assert_same_rows(extract_main_text(pages_df, **options), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5), st.integers(1, 7)
)
def test_suffix_array_matches_brute_force_search(pages, length):
    tokens = [token for page in pages for token in page]
    suffix_order, _ = sort_suffixes(np.array(tokens, int), length)
    prefixes = [tokens[i : i + length] for i in suffix_order]
    assert prefixes == sorted(prefixes) and sorted(suffix_order) == list(
        range(len(tokens))
    )

    page_ngrams = [
        [page[i : i + length] for i in range(len(page) - length + 1)] for page in pages
    ]
    frequencies = [
        [sum(ngram in other for other in page_ngrams) for ngram in ngrams]
        for ngrams in page_ngrams
    ]
    expected = [
        max(counts[max(0, i - length + 1) : i + 1], default=1)
        for page, counts in zip(pages, frequencies)
        for i in range(len(page))
    ]
    page_ids = np.array([i for i, page in enumerate(pages) for _ in page], int)
    assert (
        max_page_frequencies(np.array(tokens, int), page_ids, length).tolist()
        == expected
    )


def test_removes_repeated_boilerplate_without_semantic_markup(spark):
    def render_page(i):
        rotating_ad = generate_text(f"advert {i % 4}", 12)
        body = f"<p>{generate_text(i, 30)}</p><p>Read more</p><p>{generate_text(-i - 100, 20)}</p>"
        return f"<div>{TOP}</div><div>{body}</div><div>{rotating_ad}</div><div>{BOTTOM} {i}</div>"

    cases = [
        (render_page(i), f"{generate_text(i, 30)} {generate_text(-i - 100, 20)}")
        for i in range(150)
    ]
    assert_extracted(spark, cases + cases[:1] * 70, group_pages=80)


@pytest.mark.parametrize("group_pages", [1, 1_000_000])
def test_removes_rare_boilerplate_regardless_of_group_size(spark, group_pages):
    def render_page(i):
        ad = f"<div>{generate_text(f'advert {i // 2}', 14)}</div>" if i < 6 else ""
        return f"<article><p>{generate_text(i, 60)}</p>{ad}</article>"

    cases = [(render_page(i), generate_text(i, 60)) for i in range(40)]
    duplicate = (
        f"<article><p>{generate_text(40, 60)}</p><div>{TOP}</div></article>",
        f"{generate_text(40, 60)} {TOP}",
    )
    assert_extracted(spark, cases + [cases[0], duplicate] * 5, group_pages=group_pages)


@pytest.mark.parametrize("group_pages", [1, 1_000_000])
def test_infers_body_location_from_all_distinct_pages_of_host(spark, group_pages):
    def make_case(i, num_other_words):
        body = generate_text(i, 30)
        other_text = generate_text(f"other {i}", num_other_words)
        return (
            f"<div class=first>{body}</div><div class=second>{other_text}</div>",
            body,
        )

    cases = [make_case(i, 10) for i in range(12)] + [
        make_case(i, 50) for i in range(12, 16)
    ] * 5
    assert_extracted(spark, cases, group_pages=group_pages)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1))
)
def test_rice_coding_round_trips_sorted_int64_values(sequences):
    values = np.array(
        [value for sequence in sequences for value in sorted(sequence)], np.int64
    )
    offsets = sizes_to_offsets(list(map(len, sequences)))
    decoded, decoded_offsets = rice.decode_sorted(rice.encode_sorted(values, offsets))
    assert (
        decoded.tolist() == values.tolist()
        and decoded_offsets.tolist() == offsets.tolist()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=20), max_size=5), st.integers(1, 5)
)
def test_substring_subset_counts_match_full_counts(pages, length):
    tokens = np.array([token for page in pages for token in page], np.uint64)
    page_ids = np.array([i for i, page in enumerate(pages) for _ in page], int)
    hashes, counts = count_substrings(tokens, page_ids, length)
    assert (
        count_pages(tokens, page_ids, length, hashes[::4]).tolist()
        == counts[::4].tolist()
    )


def test_unique_text_is_not_shuffled_as_a_hash_per_word(spark):
    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        local_dirs = (
            Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    rows = [(i, "http://site.test/", generate_text(i, 2_000)) for i in range(100)]
    pages_df = create_literal_df(spark, rows, "page_id long, url string, html string")
    result_df = extract_main_text(pages_df, group_pages=25)
    existing_files = list_shuffle_files()
    assert_same_rows(result_df, [(*row, len(row[2])) for row in rows])
    shuffle_bytes = sum(
        file.stat().st_size for file in list_shuffle_files() - existing_files
    )
    compressed_bytes = sum(len(zlib.compress(text.encode())) for *_, text in rows)
    assert compressed_bytes < shuffle_bytes < compressed_bytes + 2 * 2_000 * len(rows)


def test_hash_collisions_are_not_treated_as_repeated_substrings(spark, monkeypatch):
    monkeypatch.setattr(main_text, "_MARKS_PER_HTML_BYTE", 0)
    cases = [
        (f"<article><p>{generate_text(i, 30)}<p>{PLEA}</article>", generate_text(i, 30))
        for i in range(11)
    ]
    assert_extracted(spark, cases, group_pages=2)


def test_text_repeated_across_hosts_is_not_boilerplate(spark):
    cases = [
        (f"<p>{TOP}<p>{generate_text(i, 9)}", f"{TOP} {generate_text(i, 9)}")
        for i in range(4)
    ]
    assert_extracted(spark, cases, url="http://site{}.test/")


@pytest.mark.parametrize("heading", ["h1>", "h2>"])
def test_extracts_articles_for_all_site_styles_and_sizes(spark, heading):
    sites = [
        generate_site(style, num_pages) for style in STYLES for num_pages in (1, 3, 30)
    ]
    rows = [
        (f"http://{i}.test", *page) for i, site in enumerate(sites) for page in site
    ]
    pages_df = create_literal_df(spark, rows, "url string, html string, article string")
    pages_df = pages_df.withColumn("html", replace("html", lit("h1>"), lit(heading)))
    result_df = extract_main_text(pages_df, key="article").select("article", "text")
    assert_same_rows(result_df, [(article, article) for *_, article in rows])


@pytest.mark.parametrize("pages", [4, 10])
def test_keeps_partially_shared_article_text_and_removes_sitewide_text(spark, pages):
    bodies = [f"{generate_text(i % 2, 30)} {i}" for i in range(pages)]
    teaser = generate_text(0, 30)
    cases = [
        (f"<p>{teaser}<article><p>{body}<p>{PLEA}</article>", body) for body in bodies
    ]
    assert_extracted(spark, cases)


@pytest.mark.parametrize("limit", [1, 4_000])
def test_oversized_page_uses_host_wide_frequencies(spark, monkeypatch, limit):
    monkeypatch.setattr(main_text, "_PACKED_BYTES_PER_ARRAY", limit)
    bodies = [generate_text(i, 20_000 if i == 5 else 30) for i in range(11)]
    assert_extracted(
        spark, [(f"<article><p>{body}<p>{PLEA}</article>", body) for body in bodies]
    )


@pytest.mark.parametrize("element", ["article", "div"])
def test_keeps_article_when_host_has_only_duplicates(spark, element):
    article = f"<{element}><h1>Title</h1><p>{generate_text(0, 90)}</{element}>"
    pages = [
        f"<div>{TOP}</div>{article}<div>{generate_text(i + 1, 9)}</div>"
        for i in range(4)
    ]
    assert_extracted(spark, [(page, f"Title {generate_text(0, 90)}") for page in pages])


def test_html_parsing_matches_browser_rendering(spark):
    long_text = generate_text("long", 200_000)
    page_with_boilerplate = (
        "<header><h1>Site</h1></header><nav>Menu</nav><div id=cookieNotice>Cookies</div>"
        "<main class='has-sidebar'><article><header><h1>Title</h1></header><p class=ad>Buy"
        "<p>Text<button>Share</button>.<form>Mail</form><aside>Side</aside><p hidden>No"
        "<article>Comment</article><footer>Tags</footer></article><article>Teaser</article></main>"
    )
    cases = [
        (page_with_boilerplate, "Title Text."),
        (
            "<title>No</title><script>a='</p>'</script><STYLE>b{}</STYLE><!-- <p>no -->yes",
            "yes",
        ),
        (
            "<p>un<b>bro</b>ken<br>line</p>\n<li> two \t&nbsp;words",
            "unbroken line two words",
        ),
        ("<p title='a>b'>1 < 2 &amp;lt; &#x1F600; &copy;</i></div>", "1 < 2 &lt; 😀 ©"),
        (
            "<form><nav>Menu</nav><h1>Title</h1><p>All in a form.</form>",
            "Title All in a form.",
        ),
        ("<div class=post><header><h1>Title</h1></header>Text</div>", "Title Text"),
        ("<p>open<!-- never closed", "open"),
        ("<div>" * 30_000 + "deep" + '<a x="' * 30_000, "deep"),
        (f"<article>{long_text}</article>", long_text),
        ("<nav>Only a menu</nav>", ""),
        ("", ""),
        (None, ""),
    ]
    assert_extracted(spark, cases, url="http://site{}.test/")


def test_extracts_text_for_duplicate_rows_with_null_keys_and_urls(spark):
    schema = "page_id long, url string, html string"
    pages_df = create_literal_df(spark, [(None, None, TOP)] * 3, schema)
    assert (
        collect_rows(extract_main_text(pages_df)) == [(None, None, TOP, len(TOP))] * 3
    )
    assert collect_rows(extract_main_text(create_literal_df(spark, [], schema))) == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table_rows(sample_dir, "pages", "page_id", "html")
    result_df = queries.main_texts(spark, sample_dir).select("page_id", "text")
    assert_same_rows(
        result_df, [(page_id, extract_article(page)) for page_id, page in pages]
    )
