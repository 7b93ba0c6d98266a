"""Classify text quality with histogram gradient-boosted trees over vocabulary-independent features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seisframe.llm.classifiers import (
    ClassifierSettings,
    FlatTrees,
    fit_trees,
    sample_labelled_docs,
    probability,
    safe_divide,
)
from seisframe.llm.texts import (
    CAPITAL,
    DIGIT,
    LETTER,
    PUNCTUATION,
    SYMBOL,
    Texts,
    segmented_unique,
    derive_text_column,
    segmented_reduce,
    hash_shingles,
)
from seisframe.storage.scratch import stage


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> FlatTrees:
    """Train a classifier on ``labels`` (``doc_id``, and ``label`` 1 for good text), sampling at most ``max_rows``.

    Unless both classes are present, the model predicts the smoothed positive rate, or 0.5 if there are no labels.
    """
    features = derive_text_column(_extract_features, "array<double>").alias("features")
    return fit_trees(
        stage(
            sample_labelled_docs(docs, labels, settings).select(
                "doc_id", "label", features
            )
        ),
        settings,
    )


def score_quality(docs: DataFrame, trees: FlatTrees) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates. Null text is treated as empty.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    score = derive_text_column(
        lambda texts: probability(trees.log_odds(_extract_features(texts))), "double"
    )
    return docs.select("doc_id", score.alias("score"))


def document_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, character, word, repetition and line statistics over each full text; empty texts get zeros."""
    texts = Texts.of(column)
    char_classes = texts.kinds()
    is_char_start = texts.starts_character()
    words = texts.ascii_lower().spaced_words()
    lines = texts.runs(~texts.any_of("\r\n"))
    n_characters = texts.count(is_char_start)
    n_words = words.per_text()
    n_lines = lines.per_text()
    word_bytes = words.ends - words.starts
    line_bytes = lines.ends - lines.starts
    hashes = words.hashes()
    ends_sentence = texts.any_of(".!?")
    is_punct_or_symbol = char_classes & (PUNCTUATION | SYMBOL) > 0
    symbol_runs = texts.runs(is_punct_or_symbol)
    n_adjacent_duplicates = words.count(
        (hashes == np.roll(hashes, -1)) & (words.remaining() > 1)
    )
    n_non_alnum_words = words.count(
        (char_classes[words.starts] | char_classes[words.ends - 1]) & (LETTER | DIGIT)
        == 0
    )
    n_long_symbol_runs = symbol_runs.count(symbol_runs.ends - symbol_runs.starts >= 3)

    def char_ratio(mask: np.ndarray) -> np.ndarray:
        return safe_divide(texts.count(mask & is_char_start), n_characters)

    def duplicate_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return safe_divide(
            np.diff(offsets - segmented_unique(values, offsets)[1]), np.diff(offsets)
        )

    return {
        "characters": n_characters,
        "words": n_words,
        "lines": n_lines,
        "letter_share": char_ratio(char_classes & LETTER > 0),
        "capital_share": char_ratio(char_classes & CAPITAL > 0),
        "digit_share": char_ratio(char_classes & DIGIT > 0),
        "unusual_sign_share": char_ratio(
            is_punct_or_symbol & ~ends_sentence & ~texts.any_of(",;:'\"-()")
        ),
        "mean_word_bytes": safe_divide(
            segmented_reduce(np.add, word_bytes, words.offsets), n_words
        ),
        "longest_word_bytes": segmented_reduce(np.maximum, word_bytes, words.offsets),
        "short_word_share": safe_divide(words.count(word_bytes <= 3), n_words),
        "letterless_word_share": safe_divide(n_non_alnum_words, n_words),
        "sign_runs_per_word": safe_divide(n_long_symbol_runs, n_words),
        "sentences_per_word": safe_divide(
            words.count(ends_sentence[words.ends - 1]), n_words
        ),
        "stutter_share": safe_divide(n_adjacent_duplicates, n_words),
        "repeated_word_share": duplicate_ratio(hashes, words.offsets),
        "repeated_trigram_share": duplicate_ratio(
            *hash_shingles(hashes, words.offsets, 3)
        ),
        "repeated_line_share": duplicate_ratio(lines.hashes(), lines.offsets),
        "words_per_line": safe_divide(n_words, n_lines),
        "short_line_share": safe_divide(lines.count(line_bytes < 30), n_lines),
        "unfinished_line_share": safe_divide(
            lines.count(~ends_sentence[lines.ends - 1]), n_lines
        ),
    }


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))
