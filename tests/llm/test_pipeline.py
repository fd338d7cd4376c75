"""Stage-by-stage pipeline tests on documents with injected defects. The toxic term is made up."""

from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm.inputs import WORD_TOKENIZER, read, tokenizer_path
from ledgerlens.scratch import create_literal_df, stash
from ledgerlens.sources.tables import table_path
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, collect_rows


def write_corpus(spark, output_dir, rows, labels):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(table_path(output_dir, "documents"))
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        table_path(output_dir, "labels")
    )
    return str(output_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    passage = generate_text("passage", 56)
    clean = [(i, generate_text(i, 80)) for i in range(60)]
    clean += [
        (60, f"{generate_text(60, 80)} {passage}"),
        (61, None),
        (62, ""),
        (None, generate_text(63, 9_000)),
    ]
    toxic = [(i, f"{generate_text(i, 80)} snorkwit") for i in range(100, 125)]
    duplicates = [clean[1], (200, clean[2][1].upper()), (201, f"{clean[3][1]} more")]
    overlapping = [
        (300, f"{generate_text(300, 40)} {passage} {generate_text(301, 40)}"),
        (302, passage),
    ]
    trimmed = [(300, f"{generate_text(300, 40)} {generate_text(301, 40)}")]
    labels = [(doc_id, 0) for doc_id, _ in clean[:50]] + [
        (doc_id, 1) for doc_id, _ in toxic[:20]
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, clean + toxic + duplicates + overlapping, labels
    )

    docs_df = read(spark, corpus_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_by_stage = [
        clean + duplicates + overlapping,
        clean + overlapping,
        clean + trimmed,
    ]
    for (_, stage), expected_docs in zip(filter_stages, expected_by_stage, strict=True):
        input_df = docs_df
        docs_df = stash(stage(spark, docs_df, corpus_dir)).frame
        assert docs_df.dtypes == input_df.dtypes
        expected = [
            (doc_id, text, None if text is None else len(text), "extra")
            for doc_id, text in expected_docs
        ]
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars", "n_sentences"), expected
        )

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    token_counts = [
        (doc_id, len(tokenizer.encode(text or "")))
        for doc_id, text in expected_by_stage[-1]
    ]
    assert_same_rows(
        pack_stage(spark, docs_df, corpus_dir).groupBy("doc_id").sum("n_tokens"),
        token_counts,
    )


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])))
        == []
    )
