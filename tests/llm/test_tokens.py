"""Test the dynamic programming algorithm for prefix token counts against the reference tokenizer."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from seisframe.errors import InvalidModelError
from seisframe.llm.tokenizer import Tokenizer
from seisframe.llm.tokens import count_tokens, longest_prefix, prefix_token_counts
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    prose,
)

TEXT_FRAGMENTS = (
    *"aaabelstrvİΣßǅﬁ½²٣東ᄀ'.!?-<|>=1 \n",
    *(
        "the",
        "ing",
        "'ll",
        "'re",
        "'VE",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "👩‍💻",
        "🇫🇷",
    ),
    *("́", "̸", "क़", "ᅡ", "Å", " ", " ", "\x00", "\x1c", "\x85", "﻿"),
)
edge_case_texts = st.one_of(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    st.text(max_size=14),
)


def encode(tokenizer, text):
    return (
        tokenizer.encode(pa.array(text.encode().split(), pa.string()))
        .flatten()
        .to_pylist()
    )


@settings(max_examples=3_000, deadline=None, database=None, derandomize=True)
@given(edge_case_texts)
def test_token_ids_and_prefix_counts_match_reference_tokenizer(
    tokenizer, library_ids, text
):
    assert encode(tokenizer, text) == library_ids(text)
    for chunk in map(bytes.decode, text.encode().split()):
        counts = tokenizer.prefix_counts(chunk)
        assert len(counts) == len(chunk) and counts[-1] >= 0
        assert all(
            count in (-1, len(library_ids(chunk[:end])))
            for end, count in enumerate(counts, start=1)
        )


def test_encodes_long_words_with_competing_bpe_merges(tokenizer, library_ids):
    rng = random.Random(6)
    alphabets = ("a", "ah", "ol", ".!", "etaoin", "😂😭")
    words = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 80)))
        for alphabet in alphabets * 400
    ]
    assert encode(tokenizer, " ".join(words)) == library_ids(" ".join(words))


def test_encodes_first_two_unicode_planes_in_mixed_contexts(tokenizer, library_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = " ".join(f"a{character}{character}={character}1" for character in characters)
    assert encode(tokenizer, text) == library_ids(text)


def test_prefix_counts_and_truncation_match_brute_force_encoding(
    spark, tokenizer, library_ids
):
    rng, max_tokens = random.Random(7), 12
    texts = [prose(rng, n) for n in range(25)] + [
        "  They'll  say\n“Größenwahn” 12345!  " * 2,
        "z" * 90,
        " ",
    ]
    docs_df = make_documents(spark, texts)
    prefix_rows = collect_by_doc_id(
        prefix_token_counts(docs_df, tokenizer).withColumn(
            "fit", longest_prefix(col("counts"), max_tokens)
        )
    )
    for doc_id, row in collect_by_doc_id(
        count_tokens(docs_df, tokenizer, max_tokens)
    ).items():
        expected = [
            len(library_ids(texts[doc_id][:end]))
            for end in range(len(texts[doc_id]) + 1)
        ]
        max_prefix_length = max(
            end for end, count in enumerate(expected) if count <= max_tokens
        )
        assert (prefix_rows[doc_id].counts, prefix_rows[doc_id].fit) == (
            expected,
            max_prefix_length,
        )
        assert (row.n_tokens, row.fit_chars, row.fit_tokens) == (
            expected[-1],
            max_prefix_length,
            expected[max_prefix_length],
        )


def test_truncation_never_splits_combining_sequences_or_special_tokens(
    spark, tokenizer
):
    rows = prefix_token_counts(
        make_documents(spark, ["é<|endoftext|>", None]), tokenizer
    ).collect()
    assert [row.counts for row in rows] == [[0, None, 1, *[None] * 12, 2], [0]]


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer, library_ids):
    docs_df = make_edge_case_documents(spark)
    expected = [
        (row.doc_id, len((row.text or "").encode()), len(library_ids(row.text)))
        for row in docs_df.collect()
    ]
    assert [
        row[:3] for row in count_tokens(docs_df, tokenizer, 0).collect()
    ] == expected
    assert count_tokens(docs_df.limit(0), tokenizer, 5).isEmpty()


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(InvalidModelError, match="drops white space"):
        Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
