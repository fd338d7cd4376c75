"""Tests comparing piece encoding and token counts with the reference tokenizer libraries."""

import hashlib
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from ledgerlens.llm import piece_encoding, queries
from ledgerlens.llm.inputs import SENTENCEPIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from ledgerlens.llm.piece_model import PieceModel, PrefixTable
from ledgerlens.llm.pre_tokens import PreTokenizer
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.scratch import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [*" \n\t'.<|>-=_*1aeAßé×\u0301\xa0日"]
FRAGMENTS += ["  ", "the", "ing", "'s", "'LL", "<|endoftext|>"]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
    "".join
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(500)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 300) * 1_200]
    return [
        *enumerate(texts),
        (4, "one"),
        (4, "another"),
        (None, "no id"),
        (None, None),
    ]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def table(model):
    return PrefixTable(model)


@pytest.fixture(scope="module")
def pre_tokenizer():
    return PreTokenizer.load(tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


def expected_token_counts(tokenizer, rows):
    texts = [text or "" for _, text in rows]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [
        (row[0], len(text.encode()), len(encoding))
        for row, text, encoding in zip(rows, texts, encodings)
    ]


@settings(deadline=None, max_examples=500)
@given(text=TRICKY_TEXT.filter(bool))
def test_prefix_table_encoding_matches_sentencepiece(table, processor, text):
    assert table.encode(" " + text.replace("▁", " ")) == processor.encode(text)


def test_edge_case_round_trip_matches_sentencepiece(spark, rows, model, processor):
    encodings = [processor.encode(text or "") for _, text in rows]
    expected = [
        (row[0], ids, processor.decode(ids)) for row, ids in zip(rows, encodings)
    ]
    docs = documents(spark, rows)
    decoded_df = piece_encoding.decode(piece_encoding.encode(docs, model), model)
    for result in (piece_encoding.round_trip(docs, model), decoded_df):
        assert_same_rows(result.select("doc_id", "ids", "decoded"), expected)
    assert collect_rows(piece_encoding.round_trip(documents(spark, []), model)) == []


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, processor):
    rng = random.Random(0)
    pool = [0, 1, 2] * 20 + [*range(3, 330), processor.piece_to_id("▁")]
    id_lists = [rng.choices(pool, k=rng.randint(1, 6)) for _ in range(2_000)]
    df = create_literal_df(
        spark, [(ids,) for ids in [*id_lists, None, [None]]], "ids array<int>"
    )
    expected = [*zip(id_lists, processor.decode(id_lists)), (None, ""), ([None], "")]
    assert_same_rows(piece_encoding.decode(df, model), expected)


def test_rejects_non_bpe_model(processor, tmp_path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        processor.serialized_model_proto()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="not a plain BPE model"):
        PieceModel.load(str(tmp_path / "unigram.model"))


@settings(deadline=None, max_examples=500)
@given(text=TRICKY_TEXT)
def test_pre_token_piece_counts_sum_to_token_count(pre_tokenizer, tokenizer, text):
    _, pre_tokens = pre_tokenizer.split(pa.array([text]))
    total = pc.sum(pre_tokenizer.count_pieces(pre_tokens), min_count=0).as_py()
    assert total == len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    ("name", "max_common"),
    [(WORD_TOKENIZER, 0), (WORD_TOKENIZER, 40), ("byte_bpe_50k.json", 999)],
)
def test_counts_do_not_depend_on_which_pre_tokens_are_shuffled(
    spark, rows, name, max_common
):
    path = tokenizer_path(name)
    result = count_tokens(
        documents(spark, rows), PreTokenizer.load(path), max_common=max_common
    )
    assert_same_rows(result, expected_token_counts(Tokenizer.from_file(path), rows))


def test_count_tokens_returns_no_rows_for_empty_input(spark, pre_tokenizer):
    assert collect_rows(count_tokens(documents(spark, []), pre_tokenizer)) == []


def test_sample_corpus_matches_reference_libraries(
    spark, sample_dir, processor, tokenizer
):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text in docs]
    expected_digests = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(processor.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(queries.piece_digests(spark, sample_dir), expected_digests)
    expected_counts = [
        (*row, row[-1] > 2048) for row in expected_token_counts(tokenizer, docs)
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected_counts)
