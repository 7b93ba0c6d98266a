"""Encode full texts to ``Tokenizer`` ids, for jobs that do not need prefix token counts.

The tokenizer drops whitespace, so a space can represent its end-of-word suffix. That turns it into a plain
byte-level BPE, which ``tiktoken`` encodes faster than the prefix-based algorithm does.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from seisframe.llm.text_encoder import merge_ranks
from seisframe.llm.texts import Texts, to_binary, from_binary, lengths_to_offsets
from seisframe.llm.tokenizer import Tokenizer

# The representation of a space in byte-level vocabularies.
_SPACE = "Ġ"


class WordEncoder:
    """Produces the same ids as ``Tokenizer.encode``, falling back to it for chunks with context-dependent characters."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = json.loads(Path(tokenizer.path).read_text(encoding="utf-8"))["model"]
        self._tokenizer = tokenizer
        self._ranks = _ranks_with_spaces(model)

    def for_task(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes a batch of texts to a flat array of token ids and per-text offsets."""
        encode_chunks = self._bulk_encoder() if self._ranks else self._by_prefixes

        def encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            chunks = Texts.of(column).spaced_words()
            dict_encoded = chunks.strings().dictionary_encode()
            ids, offsets = from_binary(
                encode_chunks(dict_encoded.dictionary).take(dict_encoded.indices),
                self._tokenizer.id_type,
            )
            return ids, offsets[chunks.offsets]

        return encode

    def _by_prefixes(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids packed as binary, which Arrow copies faster than lists."""
        ids = self._tokenizer.encode(chunks)
        return to_binary(
            ids.flatten().to_numpy().astype(self._tokenizer.id_type),
            ids.offsets.to_numpy(),
        )

    def _bulk_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a ``_by_prefixes`` equivalent that encodes all words as one text and splits the ids at word ends."""
        encoding = tiktoken.Encoding(
            "words", pat_str="[^ ]+ ", mergeable_ranks=self._ranks, special_tokens={}
        )
        is_word_end = np.zeros(encoding.n_vocab, bool)
        is_word_end[
            [rank for token, rank in self._ranks.items() if token.endswith(b" ")]
        ] = True

        def encode(chunks: pa.Array) -> pa.Array:
            text, n_words = self._tokenizer.spaced(chunks)
            ids = encoding.encode_to_numpy(text).astype(self._tokenizer.id_type)
            bulk_encoded = to_binary(
                ids,
                np.append(0, np.flatnonzero(is_word_end.take(ids)) + 1)[
                    lengths_to_offsets(n_words)
                ],
            )
            indices = np.arange(len(chunks))
            fallback_indices = np.flatnonzero(n_words == 0)
            indices[fallback_indices] = len(chunks) + np.arange(len(fallback_indices))
            return pa.concat_arrays(
                [bulk_encoded, self._by_prefixes(chunks.take(fallback_indices))]
            ).take(indices)

        return encode


def _ranks_with_spaces(model: dict) -> dict[bytes, int] | None:
    """Return ``merge_ranks`` for the model with each character first merged with a trailing space, or None if unsupported."""
    suffix = model["end_of_word_suffix"]
    vocab = model["vocab"]
    alphabet = tokenizers.pre_tokenizers.ByteLevel.alphabet()
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    if (
        not suffix
        or any(char + suffix not in vocab for char in alphabet)
        or any(_SPACE in a + b for a, b in merges)
    ):
        return None

    suffix_merges = [
        (char, _SPACE)
        for char in sorted(alphabet, key=lambda char: vocab[char + suffix])
    ]
    byte_level_model = {
        "vocab": {
            token.replace(suffix, _SPACE): token_id for token, token_id in vocab.items()
        },
        "merges": suffix_merges
        + [(first, second.replace(suffix, _SPACE)) for first, second in merges],
    }
    return merge_ranks(
        byte_level_model,
        tokenizers.Tokenizer(tokenizers.models.BPE(**byte_level_model)),
    )
