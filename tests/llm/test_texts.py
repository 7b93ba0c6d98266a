"""Test the vectorised word helpers against regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seisframe.llm.texts import (
    LETTER,
    Texts,
    segmented_unique,
    split_batches,
    map_texts,
    hash_shingles,
)

batches = st.lists(st.text("abAB09 \t\n.-_é東🙂\x00 ", max_size=40), max_size=6)
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def ascii_lower(text):
    return text.encode().lower().decode()


@hypothesis_settings
@given(batches)
def test_word_splitting_matches_regex_and_respects_text_boundaries(texts):
    batch = Texts.of(pa.array(["sliced off", *texts], pa.string())[1:])
    cases = (
        (batch.ascii_lower().spaced_words(), r"[^\x20\x09-\x0D]+"),
        (batch.plain_words(), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    )
    for words, pattern in cases:
        expected = [re.findall(pattern, ascii_lower(text)) for text in texts]
        flattened = [word for text_words in expected for word in text_words]
        assert words.per_text().tolist() == list(map(len, expected))
        assert words.strings().to_pylist() == flattened
        assert (
            len(set(zip(flattened, words.hashes())))
            == len(set(flattened))
            == len(set(words.hashes()))
        )


@hypothesis_settings
@given(batches, st.integers(1, 5))
def test_distinct_shingle_counts_match_python_sets(texts, shingle_size):
    words = Texts.of(pa.array(texts, pa.string())).spaced_words()
    _, offsets = segmented_unique(
        *hash_shingles(words.hashes(), words.offsets, shingle_size)
    )
    word_lists = [text.encode().split() for text in texts]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(1, len(w) - shingle_size + 1))
            if w
        }
        for w in word_lists
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingle_sets))


@hypothesis_settings
@given(st.lists(st.text(max_size=20), max_size=4))
def test_recognises_unicode_letters(texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    n_letters = batch.count((batch.kinds() & LETTER > 0) & batch.starts_character())
    assert n_letters.tolist() == [sum(map(str.isalpha, text)) for text in texts]


def test_long_word_hashes_are_sensitive_to_byte_position():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    assert len(set(Texts.of(pa.array(words)).spaced_words().hashes())) == len(words)


def test_split_batches_preserves_rows():
    batch = pa.record_batch({"text": ["a" * n for n in (0, 5, 90, 3, 3, 0, 7)]})
    sub_batches = list(split_batches([batch, batch.slice(0, 0)], part_bytes=10))
    assert len(sub_batches) > 1 and pa.concat_batches(sub_batches).equals(batch)


def test_invalid_utf8_is_replaced_before_it_reaches_a_task(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert (
        map_texts(docs_df, lambda texts: {"seen": texts}, "seen string").first().seen
        == "a�b"
    )
