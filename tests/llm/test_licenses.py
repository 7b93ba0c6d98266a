"""Seeded fuzzy search against edit distances. The damaged notices are made up for the tests."""

import random

import pytest

from seisframe.llm.licenses import Notice, find_notices
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    prose,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def test_span_offsets_refer_to_original_text(spark):
    text = "Größe 東京: Released UNDER the\n  MIT-License. Later (Apache Licence, Version 2.0), CC BY-NC cc by nc."
    notices = find_notices(make_documents(spark, [text])).first().notices
    assert [
        (n.label, n.edits, n.first_word, text[n.start : n.end]) for n in notices
    ] == [
        ("mit", 0, 3, "UNDER the\n  MIT-License"),
        ("apache-2", 1, 8, "Apache Licence, Version 2"),
        ("cc-by-nc", 0, 13, "CC BY-NC"),
        ("cc-by-nc", 0, 16, "cc by nc"),
    ]


def test_seeded_search_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(5)
    phrase = "permission is hereby granted"

    def corrupt_phrase(n_edits):
        letters = list(phrase)
        for _ in range(n_edits):
            position = rng.randrange(len(letters))
            letters[position : position + rng.randrange(2)] = rng.choice(
                ["", "x", "é", " "]
            )
        return "".join(letters)

    texts = [
        f"{prose(rng, i % 3)} {corrupt_phrase(i % 8)} {prose(rng, i % 2)}"
        for i in range(300)
    ]
    for doc_id, row in collect_by_doc_id(
        find_notices(make_documents(spark, texts), [Notice("mit", phrase, 3)])
    ).items():
        words = texts[doc_id].lower().replace(".", "").split()
        ngrams = [
            " ".join(words[i:j])
            for i in range(len(words))
            for j in range(i + 1, len(words) + 1)
        ]
        min_distance = min(edit_distance(ngram, phrase) for ngram in ngrams)
        assert [notice.edits for notice in row.notices] == (
            [min_distance] if min_distance <= 3 else []
        ), texts[doc_id]


def test_distinguishes_similar_licenses_and_versions_and_ignores_partial_words(spark):
    header = "General Public License as published by the Free Software Foundation, either version"
    cases = {
        "Apache License, Version 1.1": [],
        "GNU General Public Licence version 2": ["gpl-2"],
        "under the MPL license": ["mpl"],
        "soccer by nch, acc by nc": [],
        "All r1ghts reserved": ["all-rights-reserved"],
        "all flights reserved": [],
        "under the BSL license, under the MIL license, under the ZPL license": [],
        **{
            f"Released undr the {name.upper()} licence": [name]
            for name in "agpl bsd epl gpl lgpl mit mpl".split()
        },
        f"the GNU {header} 3 of the License": ["gpl-3"],
        f"the GNU {header} 2 of the License": ["gpl-2"],
        f"the GNU Lesser {header} 3 of the License": ["lgpl"],
    }
    actual = collect_by_doc_id(find_notices(make_documents(spark, list(cases))))
    assert [
        [notice.label for notice in actual[i].notices] for i in range(len(cases))
    ] == list(cases.values())


def test_reports_all_overlapping_exact_matches(spark):
    notices = (
        find_notices(
            make_documents(spark, ["free free free free"]),
            [Notice("x", "Free, free", 2)],
        )
        .first()
        .notices
    )
    assert [(notice.first_word, notice.edits) for notice in notices] == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = find_notices(make_edge_case_documents(spark)).collect()
    assert [(row.n_words, row.notices) for row in rows] == [
        (n, []) for n in (0, 0, 0, 1, 1, 5, 1, 200_000, 1, 4)
    ]
    assert find_notices(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="longer than"):
        find_notices(make_documents(spark, []), [Notice("x", "ab", 2)])
