import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablelearn.llm.token_counts import count_tokens, build_token_count_table
from tablelearn.llm.tokenization import (
    CachingSentencePiece,
    CachingTokenizer,
    broadcast_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, assert_preserves_input, generate_text
from tests.support import assert_rows, get_query_plan, values

TEXT_FRAGMENTS = [
    *"aZs7 \n\t\r\v'.,!<|>é̸́Σßİ中٣\U0001f697\x00\x1c\x85    　﻿",
    *(" ", "  ", "\n\n", "'ll", "'S", "word", " the", "2024"),
]


def generate_edge_case_texts(n):
    rng = random.Random(0)
    special_tokens = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    return [
        "".join(rng.choices(TEXT_FRAGMENTS + special_tokens * (i % 9 == 0), k=i % 25))
        for i in range(n)
    ]


def reference_token_ids(tokenizer, corpus):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in corpus
    ]


def test_splitting_and_caching_preserve_token_ids(tokenizer_file):
    corpus = generate_edge_case_texts(20_000)
    # Use a small capacity so the cache is cleared many times.
    tokenizer = CachingTokenizer(Path(tokenizer_file).read_text(), capacity=2_000)
    batches = (
        pa.array(corpus[start : start + 200]) for start in range(0, len(corpus), 200)
    )
    actual = [
        ids for batch in batches for ids in tokenizer.encode(batch).to_arrow().tolist()
    ]
    assert actual == reference_token_ids(Tokenizer.from_file(tokenizer_file), corpus)
    assert len(tokenizer.split(pa.array(["One, two\nthree."])).starts) == 6


def test_unrecognized_tokenizer_falls_back_to_encoding_whole_texts(tokenizer_file):
    config = json.loads(Path(tokenizer_file).read_text())
    tokenizer_json = json.dumps(
        {**config, "normalizer": {"type": "Prepend", "prepend": "x"}}
    )
    corpus = generate_edge_case_texts(200)
    actual = (
        CachingTokenizer(tokenizer_json).encode(pa.array(corpus)).to_arrow().tolist()
    )
    assert actual == reference_token_ids(Tokenizer.from_str(tokenizer_json), corpus)


def test_splitting_and_caching_preserve_sentencepiece_token_ids():
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(0)
    whitespace_cases = [
        "".join(rng.choices([" ", " ", "▁", "Á", "a", "<s>"], k=i % 9))
        for i in range(4_000)
    ]
    corpus = [*generate_edge_case_texts(10_000), *whitespace_cases]
    tokenizer = CachingSentencePiece(Path(path).read_bytes(), capacity=2_000)
    batches = (
        pa.array(corpus[start : start + 200]) for start in range(0, len(corpus), 200)
    )
    actual = [
        ids for batch in batches for ids in tokenizer.encode(batch).to_arrow().tolist()
    ]
    assert actual == SentencePieceProcessor(model_file=path).encode(corpus)
    assert tokenizer.split(pa.array(["One,  two three "])).strings(slice(None)) == [
        "One,",
        " two",
        "three ",
    ]


def test_sentencepiece_counts_tokens_in_edge_case_rows(odd_docs, no_docs):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    expected = [
        (doc_id, len(model.encode(text or ""))) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(count_tokens(odd_docs, path).select("doc_id", "n_tokens"), expected)
    assert count_tokens(no_docs, path).isEmpty()


@pytest.mark.parametrize("table_size", [0, 50])
def test_counts_are_exact_regardless_of_lookup_table_size(
    texts, tokenizer_file, table_size
):
    corpus = [
        *generate_edge_case_texts(500),
        *(generate_text(seed, 300) for seed in range(20)),
    ]
    counts_df = count_tokens(texts(corpus), tokenizer_file, table_size, sample_size=200)
    assert values(counts_df, "n_tokens") == list(
        map(len, reference_token_ids(Tokenizer.from_file(tokenizer_file), corpus))
    )
    assert "Exchange" not in get_query_plan(counts_df)


def test_lookup_table_contains_most_frequent_pre_tokens(spark, texts, tokenizer_file):
    table = build_token_count_table(
        texts([" a a a b b c"] * 9), broadcast_tokenizer(spark, tokenizer_file), size=1
    )
    pre_tokens = CachingTokenizer(Path(tokenizer_file).read_text()).split(
        pa.array([" a b"])
    )
    assert table.get(pre_tokens.hashes()).tolist() == [1, -1]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tokenizer_file):
    counts_df = count_tokens(odd_docs, tokenizer_file)
    expected = reference_token_ids(
        Tokenizer.from_file(tokenizer_file), [text for _, text, *_ in EDGE_CASE_ROWS]
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(row[0], len(ids)) for row, ids in zip(EDGE_CASE_ROWS, expected)],
    )
    assert_preserves_input(counts_df, odd_docs, ["n_tokens"])
    assert count_tokens(no_docs, tokenizer_file).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tokenizer_file):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    counts_df = count_tokens(
        spark.sql("SELECT string(X'61FF62') AS text"), tokenizer_file
    )
    assert values(counts_df, "n_tokens") == list(
        map(len, reference_token_ids(Tokenizer.from_file(tokenizer_file), ["a\ufffdb"]))
    )
