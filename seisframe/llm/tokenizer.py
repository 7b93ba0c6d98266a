"""Pre-tokenize text according to a ``tokenizers`` file, for encoding with ``PrefixBpe``.

The ``tokenizers`` library defines how text is normalised and split. Most characters are context-independent,
so it is called once per distinct character; only chunks with a context-dependent one are passed to it in full.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from seisframe.errors import InvalidModelError
from seisframe.llm.prefix_bpe import WORD_END, PrefixBpe
from seisframe.llm.texts import (
    Texts,
    decode_code_points,
    lengths_to_offsets,
    segmented_reduce,
)

# Character classes: letters and signs each form runs, a digit is its own word, and the rest are context-dependent.
_LETTER, _SIGN, _DIGIT, _CONTEXTUAL = range(4)
# Hangul vowels and final consonants: the only non-mark characters that combine with the preceding character.
_COMBINING_JAMO = range(0x1160, 0x1200)
# A tokenizer file is accepted if this module and the tokenizers library encode this text identically.
_PROBE_TEXT = "They'll  RE-ENCODE 1,234 naïve\nprefixes...\t(aaaaaaa) 東京 🙂!"
_SYMBOL_LIST_TYPE = pa.list_(pa.int32())


class Tokenizer:
    """A byte-level BPE that drops white space. It encodes *chunks*: texts without ASCII white space."""

    def __init__(self, path: str) -> None:
        self.path = path
        content = Path(path).read_text(encoding="utf-8")
        hf_tokenizer = tokenizers.Tokenizer.from_str(content)
        config = json.loads(content)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self.id_type = np.min_scalar_type(max(hf_tokenizer.get_vocab().values()))
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        try:
            self._bpe = PrefixBpe(config["model"], self._specials)
            ids = self.encode(pa.array(_PROBE_TEXT.split())).flatten().to_pylist()
        except (KeyError, ValueError) as error:
            raise InvalidModelError(
                f"'{path}' is not a byte-level BPE whose merges build on each other"
            ) from error
        if ids != hf_tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids:
            raise InvalidModelError(
                f"'{path}' is not a BPE that encodes words apart and drops white space"
            )

    def encode(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk."""
        symbols = self._symbols(chunks)
        ids, token_ends = self._bpe.encode(symbols.flatten().to_numpy())
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, symbols.offsets).astype(np.int32), ids
        )

    def prefix_counts(self, chunk: str) -> list[int]:
        """Return the token count after each character of a chunk, or -1 inside a special token or grapheme cluster."""
        counts_by_symbol = [0]
        for word in self._words(chunk):
            counts, tokens_before = (
                self._bpe.prefix_counts(self._spelled(word)),
                counts_by_symbol[-1],
            )
            if regex.fullmatch("'[a-z]{2}", word):
                # The first two characters of a contraction such as 'll pre-tokenize as two words.
                counts[1] = 2
            counts_by_symbol += [tokens_before + count for count in counts]

        counts, n_symbols, width_cache = [], 0, {}
        for part in self._around_specials.split(chunk):
            for unit in (
                [part] if part in self._specials else regex.findall(r"\X", part)
            ):
                if unit not in width_cache:
                    width_cache[unit] = sum(
                        len(self._spelled(word)) for word in self._words(unit)
                    )
                n_symbols += width_cache[unit]
                counts += [-1] * (len(unit) - 1) + [counts_by_symbol[n_symbols]]
        return counts

    def spaced(self, chunks: pa.Array) -> tuple[str, np.ndarray]:
        """Return the normalised words of non-empty chunks, each followed by a space, and the word count per chunk.

        A chunk yields no words if any character is context-dependent or normalises to multiple characters.
        """
        code_points = decode_code_points(Texts.of(chunks).data)
        lengths = pc.utf8_length(chunks).to_numpy()
        offsets = lengths_to_offsets(lengths)
        counts = np.bincount(code_points)
        class_lookup = np.full(len(counts), _CONTEXTUAL, np.int8)
        normalized_lookup = np.zeros(len(counts), "<u4")
        for code in np.flatnonzero(counts):
            if len(normalized := self._normalized(chr(code))) == 1:
                class_lookup[code], normalized_lookup[code] = self._behaviour(
                    chr(code)
                )[0], ord(normalized)

        classes = class_lookup.take(code_points)
        eligible = np.repeat(
            segmented_reduce(np.maximum, classes, offsets) != _CONTEXTUAL, lengths
        )
        ends_word = _word_end_mask(classes, offsets) & eligible
        text = np.insert(
            normalized_lookup.take(code_points[eligible]),
            np.flatnonzero(ends_word[eligible]) + 1,
            ord(" "),
        )
        return text.tobytes().decode("utf-32-le"), segmented_reduce(
            np.add, ends_word, offsets, np.int32
        )

    def _symbols(self, chunks: pa.Array) -> pa.ListArray:
        """Convert each chunk to BPE symbols, with ``WORD_END`` after each word."""
        char_ids, distinct_codes = pd.factorize(
            decode_code_points(Texts.of(chunks).data)
        )
        offsets = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
        char_info = [self._behaviour(chr(code)) for code in distinct_codes]
        classes = np.array([char_class for char_class, _ in char_info], np.int8)[
            char_ids
        ]
        ends_word = _word_end_mask(classes, offsets)

        lookup = pa.array(
            [symbols + end for _, symbols in char_info for end in ([], [WORD_END])],
            _SYMBOL_LIST_TYPE,
        )
        char_symbols = lookup.take(2 * char_ids + ends_word)
        chunk_symbols = pa.ListArray.from_arrays(
            char_symbols.offsets.take(offsets), char_symbols.flatten()
        )

        fallback_rows = np.flatnonzero(
            segmented_reduce(np.maximum, classes, offsets) == _CONTEXTUAL
        )
        fallback_symbols = [
            list(
                chain.from_iterable(
                    [*self._spelled(word), WORD_END] for word in self._words(chunk)
                )
            )
            for chunk in chunks.take(fallback_rows).to_pylist()
        ]
        rows = np.arange(len(chunks))
        rows[fallback_rows] = len(chunks) + np.arange(len(fallback_symbols))
        return pa.concat_arrays(
            [chunk_symbols, pa.array(fallback_symbols, _SYMBOL_LIST_TYPE)]
        ).take(rows)

    def _behaviour(self, character: str) -> tuple[int, list[int]]:
        """Return a character's class and symbols, based on how it pre-tokenizes between letters and between signs."""
        is_combining = (
            unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
            or ord(character) in _COMBINING_JAMO
        )
        starts_sequence = character == "'" or any(
            special.startswith(character) for special in self._specials
        )
        words = self._words(character)
        if is_combining or starts_sequence or len(words) != 1:
            return _CONTEXTUAL, []
        joins_letters, joins_signs = (
            len(self._words(f"{probe}{character}{probe}")) == 1 for probe in "x!"
        )
        return (
            _LETTER if joins_letters else _SIGN if joins_signs else _DIGIT
        ), self._spelled(words[0])

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize text into words with one character per byte; each special token is a separate word."""
        words = []
        for part in self._around_specials.split(text):
            if part in self._specials:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalized(part)
                    )
                ]
        return words

    def _normalized(self, text: str) -> str:
        return self._normalizer.normalize_str(text) if self._normalizer else text

    def _spelled(self, word: str) -> list[int]:
        return [
            self._bpe.symbols[symbol]
            for symbol in ([word] if word in self._specials else word)
        ]


def _word_end_mask(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that end a word in a batch of chunks."""
    ends_word = (classes != np.roll(classes, -1)) | (classes == _DIGIT)
    ends_word[offsets[1:] - 1] = True
    return ends_word
