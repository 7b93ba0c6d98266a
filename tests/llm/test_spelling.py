"""Spelling variants against trying every edit of every word. The misspellings are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from seisframe.llm import queries, spelling
from seisframe.llm.fm_index import DELIMITER, LEFT, RIGHT, SIZE, BidirectionalIndex
from seisframe.llm.spelling import (
    SpellingSettings,
    group_variants,
    extract_word_occurrences,
)
from seisframe.llm.tables import read_corpus_table
from seisframe.session import create_local_df
from tests.helpers import collect_sorted
from tests.llm.corpora import make_documents, make_edge_case_documents


def reference_variant_groups(
    words: list[str], settings: SpellingSettings = SpellingSettings()
) -> list[tuple]:
    """Compute the expected ``group_variants`` rows by brute force, sorted by word."""
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= settings.min_length and n >= settings.min_count
    }
    alphabet = set("".join(counts))
    neighbours = defaultdict(set)
    for word in counts:
        for variant in (
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in ["", *alphabet]
        ):
            if variant != word and variant in counts:
                neighbours[word].add(variant)
                neighbours[variant].add(word)
    most_frequent = {
        word: min(variants, key=lambda variant: (-counts[variant], variant))
        for word, variants in neighbours.items()
    }
    parents = {
        word: parent
        for word, parent in most_frequent.items()
        if counts[parent] >= settings.dominance * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in sorted(counts.items())
    ]


def extract_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def make_words_df(spark, words):
    return create_local_df(spark, [(word,) for word in words], "word string")


def test_index_counts_matches_during_bidirectional_extension():
    rng = random.Random(2)
    words = sorted(
        {"".join(rng.choices("12345", k=rng.randint(1, 9))) for _ in range(300)}
    )
    text = "".join(f"{DELIMITER}{word}" for word in words)
    index = BidirectionalIndex(np.array(list(text), int))
    terminated_text = f"{text}{DELIMITER}"
    for word_id, word in enumerate(words):
        pattern = f"{DELIMITER}{word}{DELIMITER}"
        interval = index.everything(1)
        start = stop = rng.randint(1, len(word))
        while stop - start < len(pattern):
            sides = [LEFT] * (0 < start < stop) + [RIGHT] * (stop < len(pattern))
            side = rng.choice(sides)
            extension_regex = (
                f"(?=(.){pattern[start:stop]})"
                if side == LEFT
                else f"(?={pattern[start:stop]}(.))"
            )
            assert sorted(index.continuations(interval, side)[1]) == sorted(
                map(int, set(re.findall(extension_regex, terminated_text)))
            )
            start, stop = (start - 1, stop) if side == LEFT else (start, stop + 1)
            interval = index.extend(
                interval,
                np.array([int(pattern[start if side == LEFT else stop - 1])]),
                side,
            )
            assert interval[SIZE] == len(
                re.findall(f"(?={pattern[start:stop]})", terminated_text)
            )
        assert index.words(interval, side) == word_id


@pytest.mark.parametrize("bucket_words", [1, 30, 2_000])
def test_dense_variants_match_brute_force_regardless_of_bucket_size(
    spark, many_partitions, bucket_words
):
    rng = random.Random(bucket_words)
    words = [
        "".join(rng.choices("abé東🙂", [9, 5, 2, 1, 1], k=rng.randint(1, 8)))
        for _ in range(9_000)
    ]
    settings = SpellingSettings(
        min_length=1, min_count=1, dominance=2, bucket_words=bucket_words
    )
    expected = reference_variant_groups(words, settings)
    assert any(row[1] and row[1] != row[2] for row in expected)
    assert (
        collect_sorted(group_variants(make_words_df(spark, words), settings))
        == expected
    )


def test_common_prefix_does_not_skew_buckets(spark):
    vocabulary_df = spark.range(10_000, 14_000).selectExpr(
        "concat('overandover', id) AS word", "id AS n"
    )
    bucket_sizes_df = (
        spelling._plan_searches(vocabulary_df, bucket_words=200)
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.agg({"count": "max"}).first()[0] <= 200


def test_resolves_variants_transitively_and_breaks_ties_alphabetically(spark):
    counts = {
        "receive": 625,
        "deceive": 625,
        "eceive": 125,
        "ecoive": 25,
        "ecoives": 5,
        "ecoivex": 4,
        "recieve": 6,
    }
    texts = [
        " ".join([word.upper(), word] * (n // 2) + [word] * (n % 2))
        for word, n in counts.items()
    ]
    assert collect_sorted(
        group_variants(extract_word_occurrences(make_documents(spark, texts)))
    ) == [
        ("deceive", None, "deceive", 625, 2, None),
        ("eceive", "deceive", "deceive", 125, 3, 625),
        ("ecoive", "eceive", "deceive", 25, 2, 125),
        ("ecoives", "ecoive", "deceive", 5, 1, 25),
        ("receive", None, "receive", 625, 2, None),
        ("recieve", None, "recieve", 6, 0, None),
    ]


def test_handles_edge_case_rows_long_words_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    settings = SpellingSettings(min_length=1, min_count=1)
    words = [word for doc in docs_df.collect() for word in extract_words(doc.text)]
    assert Counter(
        row.word for row in extract_word_occurrences(docs_df).collect()
    ) == Counter(words)

    long_words = ["ab" * 500] * 5 + ["ab" * 499 + "b"]
    variants_df = group_variants(
        make_words_df(spark, [None, *words, *long_words]).withColumn("n", lit("mine")),
        settings,
    )
    longest = max(words, key=len)
    expected = reference_variant_groups(
        [*(word for word in words if word != longest), *long_words], settings
    )
    assert collect_sorted(variants_df) == sorted(
        [*expected, (longest, None, longest, 1, 0, None)]
    )
    assert group_variants(extract_word_occurrences(docs_df.limit(0))).collect() == []


def test_variants_match_brute_force_on_stored_documents(spark, small_tables):
    docs = read_corpus_table(spark, small_tables, "documents").collect()
    words = [word for doc in docs for word in extract_words(doc.text)]
    assert collect_sorted(
        queries.spelling_variants(spark, small_tables)
    ) == reference_variant_groups(words)
