"""Exact round-trip tests for harmonic packing against the ``tokenizers`` library. All texts are synthetic."""

import json
import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from seisframe.llm import queries
from seisframe.llm.harmonic_packing import (
    TOKEN_TYPE,
    HarmonicSettings,
    compute_first_cuts,
    pack_harmonic,
    assemble_padded_sequences,
)
from seisframe.llm.tables import read_corpus_table
from seisframe.llm.text_encoder import TextEncoder
from tests.llm.corpora import make_documents, make_edge_case_documents, prose

FRAGMENTS = [
    *"ab Z9.'\t\n\r\x00\x1f\x85\xa0 é東🙂",
    "  ",
    "'ll",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encode(encoder):
    return encoder.for_task()


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def split_by_offsets(ids, offsets):
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def validate_and_group_pieces(pieces, capacity):
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within ``capacity``."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= capacity - piece.offset
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encode, ids_of, texts):
    assert split_by_offsets(*encode(pa.array(texts))) == [
        ids_of(text) for text in texts
    ]


def test_encodes_full_text_when_splitting_on_spaces_is_unsafe(tmp_path):
    config = json.loads(
        Path(queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE)).read_text()
    )
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (path := tmp_path / "stripping.json").write_text(json.dumps(config))
    expected = tokenizers.Tokenizer.from_file(str(path)).encode(" one two three ").ids
    assert split_by_offsets(
        *TextEncoder(path).for_task()(pa.array([" one two three ", ""]))
    ) == [expected, []]


@pytest.mark.parametrize(
    ("capacity", "cut_cost"), [(1, 0), (37, 0.5), (64, 2), (64, math.inf)]
)
def test_cuts_minimize_total_cost(capacity, cut_cost):
    def padding_cost(length):
        return capacity / (capacity // length) - length

    @cache
    def min_cost(length):
        split_costs = (
            padding_cost(head) + cut_cost + min_cost(length - head)
            for head in range(1, length)
        )
        return min([padding_cost(length), *split_costs])

    def plan_cost(length):
        head = cuts[length]
        return padding_cost(head) + (
            cut_cost + plan_cost(length - head) if head < length else 0
        )

    cuts = compute_first_cuts(capacity, cut_cost)
    assert [plan_cost(n) for n in range(1, capacity + 1)] == pytest.approx(
        [min_cost(n) for n in range(1, capacity + 1)]
    )


@pytest.mark.parametrize("n_tasks", [1, 13])
def test_packs_each_token_once_grouped_by_size_class(
    spark, encoder, ids_of, many_partitions, n_tasks
):
    rng = random.Random(21)
    texts = [prose(rng, int(rng.lognormvariate(3, 1.2))) for _ in range(1_500)]
    options = HarmonicSettings(capacity=128, end_id=7, cut_cost=2)
    packed_df = pack_harmonic(
        make_documents(spark, texts).repartition(n_tasks), encoder, options
    )
    pieces = packed_df.collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and piece.size_class == 128 // piece.length
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.tokens, TOKEN_TYPE).tolist()
    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 7] for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)

    sequences = validate_and_group_pieces(pieces, 128)
    remainders = [
        seq
        for seq in sequences.values()
        if {piece.size_class for piece in seq} != {len(seq)}
    ]
    assert all(
        n < size_class
        for size_class, n in Counter(
            p.size_class for seq in remainders for p in seq
        ).items()
    )
    assert sum(piece.length for piece in pieces) > 0.97 * 128 * len(sequences)

    for row in assemble_padded_sequences(packed_df, options).collect():
        seq = sequences.pop(row.sequence_id)
        assert row.tokens == b"".join(piece.tokens for piece in seq) + b"\7\0\0\0" * (
            128 - row.n_tokens
        )
        assert list(zip(row.doc_ids, row.offsets)) == [
            (piece.doc_id, piece.offset) for piece in seq
        ]
    assert not sequences


def test_infinite_cut_cost_does_not_split_documents_that_fit(spark, encoder):
    texts = [prose(random.Random(n), n) for n in range(0, 200, 3)]
    pieces = pack_harmonic(
        make_documents(spark, texts), encoder, HarmonicSettings(128, cut_cost=math.inf)
    ).collect()
    assert all(
        piece.length == min(128, piece.doc_tokens - piece.start) for piece in pieces
    )


def test_handles_edge_case_rows_and_empty_input(spark, encoder, ids_of):
    docs = make_edge_case_documents(spark)
    pieces = pack_harmonic(docs, encoder).collect()
    validate_and_group_pieces(pieces, 1_024)
    actual = [
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.tokens, "<u4"), p.start)
    ]
    expected = [
        (doc.doc_id, *token)
        for doc in docs.collect()
        for token in enumerate([*ids_of(doc.text), 0])
    ]
    assert Counter(actual) == Counter(expected)
    assert pack_harmonic(docs.limit(0), encoder).collect() == []


def test_harmonic_pieces_query_has_low_padding_overhead(spark, small_tables, ids_of):
    ids = {
        doc.doc_id: [*ids_of(doc.text), 0]
        for doc in read_corpus_table(spark, small_tables, "documents").collect()
    }
    pieces = queries.harmonic_pieces(spark, small_tables).collect()
    for piece in pieces:
        expected_ids = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    n_tokens = sum(map(len, ids.values()))
    assert (
        sum(piece.length for piece in pieces)
        == n_tokens
        > 0.98 * 1_024 * len(validate_and_group_pieces(pieces, 1_024))
    )
