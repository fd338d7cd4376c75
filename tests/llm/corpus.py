"""Small synthetic text corpora for tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from ledgerlens.scratch import create_literal_df
from ledgerlens.sources.tables import table_path

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key row id label score size node digest bands lost salt host path group blocks bucket order"
    " total found features probability grams ids decoded kept n_sentences shard text_hash rest"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  blanks  ",
    "\x00\x01\x1f\x7f\x85 no-break\xa0space\u200b\ufeff\ufffd",
    "It's we'LL 'quoted' ''s 12345 3.14 a1b2 <b> ×÷ÿÀ",
    "é J\u030c İI ΟΔΟΣ straße ǅ 각 =\u0338",
    "日本語の文章。中文！한국어？ 😀👩\u200d👩\u200d👧 𝔘𝔫𝔦",
    "▁marked ▁▁ <s> </s> <unk> <0x41> a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "a" * 70_001,
    " " * 1_003 + "x",
]


def generate_text(seed, num_words, words_per_sentence=8):
    """Generate random words grouped into fixed-length sentences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("bdgklmnprstaeiou", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (i % words_per_sentence == 0) for i, word in enumerate(words, 1)
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) pairs and add conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(table_path(data_dir, table_name))
    return list(zip(*(table[column].to_pylist() for column in columns)))
