"""Test batch encoding of full texts against the reference tokenizer."""

import json
import random
import sys
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from seisframe.llm.tokenizer import Tokenizer
from seisframe.llm.word_encoder import WordEncoder
from tests.llm.test_tokens import edge_case_texts


@pytest.fixture(scope="module")
def encode(tokenizer):
    return WordEncoder(tokenizer).for_task()


def encode_to_lists(encode, texts):
    token_ids, offsets = encode(pa.array(texts, pa.string()))
    return [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(edge_case_texts, max_size=5))
def test_token_ids_match_reference_tokenizer(encode, library_ids, texts):
    assert encode_to_lists(encode, texts) == list(map(library_ids, texts))


def test_encodes_long_words_with_competing_bpe_merges(encode, library_ids):
    rng = random.Random(7)
    alphabets = ("a", "aH", "ol", ".!", "etaoin", "éÉßя", "😂😭", "</w>")
    words = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 300)))
        for alphabet in alphabets * 200
    ]
    assert encode_to_lists(encode, words) == list(map(library_ids, words))


def test_encodes_unicode_characters_in_mixed_contexts(encode, library_ids):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 997),
    ]
    texts = [f"x{c}y !{c}{c}1" for c in map(chr, code_points)]
    assert encode_to_lists(encode, texts) == list(map(library_ids, texts))


def test_encodes_very_long_word(encode, library_ids):
    word = "".join(random.Random(8).choices("etaoin", k=300_000))
    assert encode_to_lists(encode, [word]) == [library_ids(word)]


def test_handles_token_ids_not_in_merge_order(tokenizer, tmp_path):
    definition = json.loads(Path(tokenizer.path).read_text(encoding="utf-8"))
    vocab = definition["model"]["vocab"]
    vocab["th"], vocab["hat</w>"] = vocab["hat</w>"], vocab["th"]
    (path := tmp_path / "swapped.json").write_text(
        json.dumps(definition), encoding="utf-8"
    )
    text = "that xthat thwart it's"
    expected = (
        tokenizers.Tokenizer.from_file(str(path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode_to_lists(WordEncoder(Tokenizer(str(path))).for_task(), [text]) == [
        expected
    ]
