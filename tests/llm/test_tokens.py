"""Tests for encoding, decoding and prefix token counts against the reference tokenizer libraries."""

import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from formtally.llm import bpe
from formtally.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    truncate_to_token_budget,
    with_prefix_counts,
)
from formtally.llm.vocabulary import (
    read_ranks,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.oracles import reference_token_count, load_reference_encoder, library_ids
from tests.llm.support import (
    BPE_RANKS_PATH,
    TOKENIZER_JSON_PATH,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    with_conflicting_columns,
)

ENCODER = bpe.Encoder(read_ranks(BPE_RANKS_PATH))
COUNTER = PrefixTokenCounter(*read_tokenizer_json(TOKENIZER_JSON_PATH))

FRAGMENTS = [
    " ",
    "\n",
    "\n\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'",
    "re",
    "ll",
    "s",
    "e",
    "a",
    "the",
    "ing",
    "=",
    "-",
    ".",
    "0",
    "19",
    "é",
    "中",
    "😀",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_token_ids_match_reference(text):
    assert ENCODER.encode(pa.array([text])).to_pylist() == [library_ids(text)]


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_prefix_counts_match_encoding_each_prefix_separately(text):
    assert COUNTER.prefix_counts(text).tolist() == [
        reference_token_count(text[:n]) for n in range(len(text) + 1)
    ]


@pytest.mark.parametrize(
    "text",
    ["a" * 20_001, "=" * 3_001, "abc" * 5_000, " " * 5_000 + "x", "0123456789" * 999],
)
def test_very_long_pretoken_matches_reference(text):
    assert ENCODER.encode(pa.array([text])).to_pylist() == [library_ids(text)]
    assert COUNTER.prefix_counts(text)[-1] == reference_token_count(text)


def test_pretokenization_matches_reference_across_unicode():
    characters = [
        chr(n)
        for n in [*range(0x3100), *range(0x3100, sys.maxunicode // 4, 23)]
        if not 0xD800 <= n < 0xE000
    ]
    texts = [f"{character}'s" for character in characters]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))
    assert [
        text
        for text in texts
        if COUNTER.prefix_counts(text)[-1] != reference_token_count(text)
    ] == []


def test_multilingual_vocabulary_matches_reference():
    path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    text = "Größenwahn überall, привет мир, こんにちは 123456"
    assert bpe.Encoder(read_ranks(path)).encode(pa.array([text])).to_pylist() == [
        load_reference_encoder(path)(text)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark):
    result_df = bpe.decode(
        bpe.encode(
            with_conflicting_columns(make_documents(spark, make_edge_case_rows())),
            BPE_RANKS_PATH,
        ),
        BPE_RANKS_PATH,
    )
    rows = result_df.collect()
    assert [(row.doc_id, row.text, row.source) for row in rows] == make_edge_case_rows()
    assert [row.token_ids for row in rows] == [
        library_ids(row.text or "") for row in rows
    ]
    assert [row.decoded for row in rows] == [(row.text or "").encode() for row in rows]
    assert "Exchange" not in get_physical_plan(result_df)


def test_null_and_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        list(zip([[64, 65], None, [64, None], [-1], [10**6], []])),
        "token_ids array<int>",
    )
    assert [
        row.decoded for row in bpe.decode(ids_df.coalesce(1), BPE_RANKS_PATH).collect()
    ] == [b"ab", None, None, None, None, b""]


def test_counts_tokens_for_edge_case_rows(spark):
    rows = count_tokens(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows())),
        TOKENIZER_JSON_PATH,
        50,
    ).collect()
    assert [(row.doc_id, row.text, row.source) for row in rows] == make_edge_case_rows()
    for row in rows:
        text = row.text or ""
        assert (row.n_tokens, row.over_limit) == (
            reference_token_count(text),
            reference_token_count(text) > 50,
        )
        assert row.fitting_chars == max(
            n
            for n in range(min(len(text), 400) + 1)
            if reference_token_count(text[:n]) <= 50
        )
        assert row.fitting_tokens == reference_token_count(text[: row.fitting_chars])


def test_precomputed_prefix_counts_support_any_token_budget(spark):
    text = "An unbelievably international committee"
    counts_df = with_prefix_counts(
        make_documents(spark, [text] * 6 + [None]), TOKENIZER_JSON_PATH
    )
    truncated_texts = [
        row[0]
        for row in counts_df.select(truncate_to_token_budget(col("doc_id"))).collect()
    ]
    assert truncated_texts == [
        "",
        "An",
        "An unbelievably",
        "An unbelievably international",
        text,
        text,
        "",
    ]


def test_handles_empty_input(spark):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), BPE_RANKS_PATH), BPE_RANKS_PATH
        ).collect()
        == []
    )
    assert (
        count_tokens(make_documents(spark, []), TOKENIZER_JSON_PATH, 5).collect() == []
    )
