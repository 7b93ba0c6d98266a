"""Detect short license notices with fuzzy matching that tolerates typos, spelling variants and OCR errors.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match exactly.
One Aho-Corasick pass finds all seeds, and bounded edit-distance matching runs only around those hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from seisframe.llm.texts import (
    Texts,
    Words,
    decode_code_points,
    map_texts,
    lengths_to_offsets,
)

_RESULT_SCHEMA = (
    "n_words long, notices array<struct<"
    "label: string, phrase: string, edits: int, first_word: long, start: long, end: long>>"
)


class Notice(NamedTuple):
    """A phrase that identifies a license, with the maximum edit distance allowed for a match.

    ``key_word`` is a word in the phrase that one edit could turn into another license name, such as 'mpl' into
    'gpl'. It must match exactly, except for letters misread as digits.
    """

    label: str
    phrase: str
    max_edits: int = 0
    key_word: str = ""


_GPL_HEADER = "gnu general public license as published by the free software foundation either version"

# Standard short notices and SPDX tags for common licenses.
NOTICES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("agpl", "under the agpl license", 2, "agpl"),
    Notice("agpl", "spdx license identifier agpl"),
    Notice("all-rights-reserved", "all rights reserved", 2, "rights"),
    Notice("apache-2", "apache license version 2", 2),
    Notice("apache-2", "apache license 2 0", 1),
    Notice("apache-2", "spdx license identifier apache 2 0"),
    Notice("boost", "boost software license", 2, "boost"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("bsd", "under the bsd license", 2, "bsd"),
    Notice("bsd", "spdx license identifier bsd"),
    Notice("busl", "business source license", 2),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "creative commons attribution 4 0", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "creative commons attribution noderivatives", 3),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("epl", "eclipse public license", 2),
    Notice("epl", "under the epl license", 2, "epl"),
    Notice("epl", "spdx license identifier epl"),
    Notice("gpl", "under the gpl license", 2, "gpl"),
    Notice("gpl-2", f"{_GPL_HEADER} 2", 3),
    Notice("gpl-2", "gnu general public license version 2", 3),
    Notice("gpl-2", "spdx license identifier gpl 2 0"),
    Notice("gpl-3", f"{_GPL_HEADER} 3", 3),
    Notice("gpl-3", "gnu general public license version 3", 3),
    Notice("gpl-3", "spdx license identifier gpl 3 0"),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("lgpl", "under the lgpl license", 2, "lgpl"),
    Notice("lgpl", "spdx license identifier lgpl"),
    Notice("mit", "under the mit license", 2, "mit"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "spdx license identifier mit"),
    Notice("mpl", "mozilla public license", 2),
    Notice("mpl", "under the mpl license", 2, "mpl"),
    Notice("public-domain", "released into the public domain", 3),
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return each row's ``n_words`` and the license ``notices`` in its text, ordered by position.

    Texts and phrases are normalized to words (ASCII letters, digits and any non-ASCII character, with
    A to Z lowercased) joined by single spaces, so punctuation and line breaks do not count as edits.
    A match covers whole words, never alters a version number or keyword, and is dropped if it overlaps a
    closer match. Each match has its notice's ``label`` and ``phrase``, its edit distance ``edits``, the index
    of its ``first_word``, and ``start`` and ``end`` offsets such that ``text[start:end]`` in Python is the notice.
    Null or empty text has no words and no notices. Duplicate rows each get a result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return map_texts(docs, _NoticeScanner(notices).scan, _RESULT_SCHEMA)


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: int


class _NoticeScanner:
    def __init__(self, notices: Sequence[Notice]) -> None:
        self.notices = list(notices)
        phrases = Texts.of(
            pa.array([notice.phrase for notice in notices], pa.string())
        ).plain_words()
        self.phrases = [phrase.strip(" ") for phrase in _join_words(phrases)]
        if not notices or any(
            not 0 <= n.max_edits < len(phrase)
            for n, phrase in zip(notices, self.phrases)
        ):
            raise ValueError(
                "At least one notice is needed, and each phrase must be longer than its max_edits"
            )

        self.key_words = [
            _compile_keyword_pattern(notice.key_word) for notice in notices
        ]
        self.patterns = []
        seed_positions = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            edit_limits = range(notice.max_edits + 1)
            self.patterns.append(
                [
                    regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                    for edits in edit_limits
                ]
            )
            boundaries = [
                len(phrase) * i // len(edit_limits) for i in range(len(edit_limits) + 1)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                seed_positions[phrase[start:end]].append((notice_idx, end - 1))
        self.seeds = ahocorasick.Automaton()
        for seed, positions in seed_positions.items():
            self.seeds.add_word(seed, positions)
        self.seeds.make_automaton()

    def scan(self, column: pa.Array) -> dict:
        """Return the ``n_words`` and ``notices`` columns for a batch of texts."""
        texts = Texts.of(column)
        words = texts.plain_words()
        matches = [
            self._located(normalized, texts, words, row)
            for row, normalized in enumerate(_join_words(words))
        ]
        return {"n_words": words.per_text(), "notices": matches}

    def _matches(self, normalized: str) -> list[_Match]:
        candidates = {
            (idx, end - offset)
            for end, positions in self.seeds.iter(normalized)
            for idx, offset in positions
        }
        verified = {
            match
            for candidate in candidates
            if (match := self._verify(normalized, *candidate))
        }
        matches, covered = [], set()
        for match in sorted(verified, key=lambda match: (match.edits, match)):
            span = range(match.start + 1, match.end)
            if match.edits == 0 or covered.isdisjoint(span):
                matches.append(match)
                covered.update(span)
        return sorted(matches)

    def _verify(self, normalized: str, notice_idx: int, start: int) -> _Match | None:
        """Return the notice's space-delimited match with the fewest edits near candidate offset ``start``, if any."""
        phrase = self.phrases[notice_idx]
        for edits, pattern in enumerate(self.patterns[notice_idx]):
            match = pattern.search(
                normalized, max(0, start - edits - 1), start + len(phrase) + edits + 1
            )
            if (
                match
                and _extract_trailing_digits(match[0])
                == _extract_trailing_digits(phrase)
                and self.key_words[notice_idx].search(match[0])
            ):
                return _Match(match.start(), match.end() - 1, edits, notice_idx)
        return None

    def _located(
        self, normalized: str, texts: Texts, words: Words, row: int
    ) -> list[tuple]:
        """Find matches in one normalized text and map them to character offsets in the original."""
        matches = self._matches(normalized)
        if not matches:
            return []
        space_offsets = np.flatnonzero(
            decode_code_points(np.frombuffer(normalized.encode(), np.uint8)) == ord(" ")
        )
        first_byte = texts.offsets[row]
        word_slice = slice(words.offsets[row], words.offsets[row + 1])
        byte_to_char = lengths_to_offsets(
            texts.data[first_byte : texts.offsets[row + 1]] & 0xC0 != 0x80
        )
        starts, ends = (
            byte_to_char[offsets[word_slice] - first_byte]
            for offsets in (words.starts, words.ends)
        )
        results = []
        for match in matches:
            first_word, end_word = np.searchsorted(
                space_offsets, [match.start, match.end]
            )
            label, phrase, *_ = self.notices[match.notice]
            results.append(
                (
                    label,
                    phrase,
                    match.edits,
                    first_word,
                    starts[first_word],
                    ends[end_word - 1],
                )
            )
        return results


def _join_words(words: Words) -> Iterator[str]:
    """Join each text's words with single spaces, including a leading and a trailing space."""
    return (
        " " + text
        for text in words.phrases(words.offsets[:-1], words.per_text()).to_pylist()
    )


def _compile_keyword_pattern(word: str) -> regex.Pattern:
    char_classes = "".join(f"[{regex.escape(letter)}0-9]" for letter in word.lower())
    return regex.compile(f" {char_classes} " if word else "")


def _extract_trailing_digits(normalized: str) -> list[str]:
    """Return the digit sequences that end a word. Digits inside a word, as in 'l1cense', count as ordinary typos."""
    return regex.findall("[0-9]+(?![^ ])", normalized)
