"""Tests for chunk boundaries, using a reference gear hash, and for fingerprint containment."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.batches import utf8
from ledgerlens.llm.fingerprints import (
    _GEAR_TABLE,
    ChunkingConfig,
    fingerprint_to_hex,
    containment,
    fingerprint,
)
from ledgerlens.scratch import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_rows


def chunk_sizes(data, config):
    gear_hash = size = 0
    for byte in data:
        gear_hash = (2 * gear_hash + int(_GEAR_TABLE[byte])) % 2**16
        size = size + 1
        threshold = 2**16 // config.normal
        threshold = threshold // 2 if size < config.normal else threshold * 2
        if size == config.largest or size >= config.smallest and gear_hash < threshold:
            yield size
            gear_hash = size = 0
    yield from [size] if size else []


@settings(deadline=None)
@given(
    st.lists(st.text()), st.sampled_from([ChunkingConfig(), ChunkingConfig(20, 64, 70)])
)
def test_chunk_boundaries_match_reference_rolling_hash(texts, config):
    texts = [*texts, generate_text(len(texts), 200), "a" * 600, ""]
    boundaries = config.cuts(*utf8(pa.array(texts)))
    expected = [size for text in texts for size in chunk_sizes(text.encode(), config)]
    assert [stop - start for start, stop in pairwise(boundaries)] == expected


def test_containment_matches_byte_overlap_regardless_of_offset(spark):
    text = generate_text(1, 2_000)
    unrelated_text = generate_text(2, 100_000)
    cases = [
        (text, text, 1.0),
        (text, f"x{text}", 1.0),
        (text, unrelated_text + text, 1.0),
        (unrelated_text + text, text, 0.02),
        (text, unrelated_text[:999] + text[: len(text) // 2], 0.5),
        (text, unrelated_text, 0.0),
        (None, "", 1.0),
        ("", text, 0.0),
        (text, None, 0.0),
    ]
    pairs_df = create_literal_df(
        spark, cases, "part string, whole string, share double"
    )
    containment_col = containment(fingerprint("part"), fingerprint("whole"))
    for actual, expected in collect_rows(pairs_df.select(containment_col, "share")):
        assert actual == pytest.approx(expected, abs=0.02)


def test_fingerprint_depends_only_on_text(spark):
    docs_df = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[::-1]]]
    )
    fingerprints = set(
        collect_rows(docs_df.select("text", fingerprint_to_hex(fingerprint("text"))))
    )
    assert (
        len(fingerprints) == len(EDGE_CASE_TEXTS)
        and {(None, ""), ("", "")} < fingerprints
    )
    assert len({hex_value for _, hex_value in fingerprints}) == len(EDGE_CASE_TEXTS) - 1
    assert collect_rows(documents(spark, []).select(fingerprint("text"))) == []


def test_rejects_chunk_size_below_hash_window():
    with pytest.raises(ValueError, match="chunk sizes"):
        ChunkingConfig(smallest=4)
