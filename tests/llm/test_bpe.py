import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lodgelake.llm import bpe, queries
from lodgelake.llm.word_splitting import (
    STANDARD_PATTERN,
    make_regex_splitter,
    split_standard,
)
from tests.llm.corpus import collect_by_id, documents, generate_words

TEXT_FRAGMENTS = [*"'''strevmldSé漢1²😀!́   \t\n\xa0\x1c\x85\0", "'re", "'ll", "'ve"]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    reference_encoding = tiktoken.Encoding(
        "own",
        pat_str=STANDARD_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@settings(database=None, deadline=None, max_examples=1500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_fast_splitter_matches_regex_splitter(texts):
    texts = pa.array(texts, pa.string())
    assert (
        split_standard(texts).to_pylist()
        == make_regex_splitter(STANDARD_PATTERN)(texts).to_pylist()
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, expected_ids):
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in tokenizer.ranks]
    texts = ["".join(rng.choices(tokens, k=60)) for _ in range(300)]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(200)]
    texts += [" ".join(char * n for n in range(1, 40)) for char in "a.0é"]
    texts += [
        None,
        "",
        "<|endoftext|>",
        "ab" * 20_000,
        " " * 3000 + "x",
        "many words, " * 100_000,
    ]
    texts += ["".join(generate_words(1, 20_000)), "a" * 1_000_000]
    round_trip_df = bpe.decode(
        bpe.encode(documents(spark, texts), tokenizer, shard_rows=6000), tokenizer
    )
    rows = round_trip_df.orderBy("doc_id").collect()
    assert [row.token_ids for row in rows] == [expected_ids(text) for text in texts]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_long_words_match_tiktoken_regardless_of_chunk_boundaries(
    spark, tokenizer, expected_ids
):
    rng = random.Random(2)
    subwords = [token.decode().lower() for token in tokenizer.ranks if token.isalpha()]
    runs = [
        unit * length for unit in ("a", "o", "ha", "é", "漢") for length in (9, 40, 333)
    ]
    texts = [
        "".join(rng.choices(subwords, k=count)) for count in (*range(5, 60), 25_000)
    ]
    texts += ["".join(rng.choices(runs + subwords[:30], k=6)) for _ in range(60)]
    texts += [
        f" {'b' * offset}{unit * 5000}"
        for offset in range(4)
        for unit in ("a", "ha", "-")
    ]
    rows = (
        bpe.encode(documents(spark, texts), tokenizer, shard_rows=100)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == [expected_ids(text) for text in texts]


def test_in_vocabulary_word_is_encoded_without_merges(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    encoded_df = bpe.encode(
        documents(spark, ["xyz xyzz aaa"]),
        bpe.Tokenizer(ranks, make_regex_splitter(r"\w+")),
    )
    assert encoded_df.first().token_ids == [257, *b"xyzz", 256, ord("a")]


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(
    spark, tokenizer
):
    lead_byte_id = tokenizer.ranks[b"\xc3"]
    ids_df = spark.createDataFrame(
        [
            ([lead_byte_id],),
            ([],),
            (None,),
            ([lead_byte_id, None],),
            ([-1],),
            ([10**6],),
        ],
        "ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(ids_df, tokenizer, "ids").collect()] == [
        b"\xc3",
        b"",
        *[None] * 4,
    ]


def test_encode_handles_duplicates_column_collisions_and_empty_input(
    spark, tokenizer, expected_ids
):
    docs_df = documents(spark, [(None, "Hello"), (None, "Hello")]).withColumns(
        {"token_ids": lit(1), "word": lit(2)}
    )
    assert (
        bpe.encode(docs_df, tokenizer).collect()
        == [(None, "Hello", expected_ids("Hello"), 2)] * 2
    )
    assert bpe.encode(documents(spark, [None]), tokenizer).first().token_ids == []
    assert bpe.encode(documents(spark, []), tokenizer).isEmpty()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        bpe.Tokenizer({b"a": 0})


def test_token_round_trip_digests_match_reference(spark, folders, expected_ids):
    rows_by_id = collect_by_id(queries.token_round_trip(spark, folders["small"]))
    for doc in spark.read.parquet(f"{folders['small']}/documents.parquet").collect():
        ids = expected_ids(doc.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        )
        assert rows_by_id.pop(doc.doc_id) == (doc.doc_id, len(ids), *digests)
    assert not rows_by_id
