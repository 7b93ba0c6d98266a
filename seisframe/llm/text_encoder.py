"""Encode full texts to token ids using any ``tokenizers`` file."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from seisframe.llm.texts import Texts, to_binary, lengths_to_offsets, segmented_reduce

# The pre-tokenization pattern that byte-level tokenizers apply before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 bytes below this encode characters up to U+02FF, which all Unicode versions in use classify identically.
_SETTLED_BYTES = 0xCC
_ID_LIST_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Produces the same ids as the ``tokenizers`` library, without added special tokens, truncation or padding.

    A plain byte-level BPE never merges a word with the following space, so texts are split there
    into *chunks*, and each distinct chunk in a batch is encoded once. Latin-script chunks go through
    ``tiktoken``, which applies the same merges several times faster.
    """

    def __init__(self, path: str) -> None:
        self._content = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._content)
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._ranks = (
            merge_ranks(config["model"], self._library())
            if _is_plain_byte_bpe(config)
            else None
        )

    def for_task(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Build a function that encodes a batch of texts into a flat array of token ids and per-text offsets."""
        hf_tokenizer = self._library()

        def encode_each(texts: pa.Array) -> pa.ListArray:
            return pa.array(
                [
                    hf_tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                    for text in texts
                ],
                _ID_LIST_TYPE,
            )

        def encode_full_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids = encode_each(column)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()

        if self._ranks is None:
            return encode_full_texts
        encode_bulk = _bulk_encoder(self._ranks)

        def encode_chunked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            chunks, chunk_offsets = _split_chunks(Texts.of(column))
            deduped = pc.dictionary_encode(chunks)
            use_bulk = self._is_ordinary(deduped.dictionary)
            parts = [
                encode_bulk(deduped.dictionary.filter(use_bulk)),
                encode_each(deduped.dictionary.filter(~use_bulk)),
            ]
            positions = (
                np.where(
                    use_bulk, np.cumsum(use_bulk), use_bulk.sum() + np.cumsum(~use_bulk)
                )
                - 1
            )
            ids = pa.concat_arrays(parts).take(positions[deduped.indices.to_numpy()])
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()[chunk_offsets]

        return encode_chunked

    def _library(self) -> tokenizers.Tokenizer:
        hf_tokenizer = tokenizers.Tokenizer.from_str(self._content)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return hf_tokenizer

    def _is_ordinary(self, chunks: pa.Array) -> np.ndarray:
        """Flag chunks that can be concatenated in any order and have no special tokens or characters above U+02FF."""
        texts = Texts.of(chunks)
        eligible = _is_chunk_boundary(
            texts.data[texts.offsets[1:] - 1], texts.data[texts.offsets[:-1]]
        )
        eligible &= (
            segmented_reduce(np.maximum, texts.data, texts.offsets) < _SETTLED_BYTES
        )
        for special_token in self._specials:
            eligible &= ~pc.match_substring(chunks, special_token).to_numpy(
                zero_copy_only=False
            )
        return eligible


def _is_chunk_boundary(prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    return (prev_bytes > ord(" ")) & (prev_bytes <= ord("~")) & (next_bytes == ord(" "))


def _split_chunks(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Split texts into non-empty chunks; return the chunks and per-text offsets into them."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = _is_chunk_boundary(texts.data[:-1], texts.data[1:])
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(texts.data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, texts.offsets
    )


def _bulk_encoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes eligible chunks as one string, then splits the ids per chunk by byte offset."""
    encoding = tiktoken.Encoding(
        "chunks",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    lengths = np.zeros(encoding.n_vocab, np.int64)
    lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(chunks: pa.Array) -> pa.ListArray:
        texts = Texts.of(chunks)
        ids = encoding.encode_to_numpy(texts.data.tobytes().decode())
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(lengths[ids]), texts.offsets).astype(
                np.int32
            ),
            ids,
        )

    return encode


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def merge_ranks(
    model: dict, hf_tokenizer: tokenizers.Tokenizer
) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if merging by lowest id could differ from the merge list.

    The two are equivalent when ids increase along the list and every token encodes to itself.
    """
    merged = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    ids = [model["vocab"][token] for token in merged]
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    is_compatible = ids == sorted(set(ids)) and all(
        len(hf_tokenizer.model.tokenize(token)) == 1 for token in alphabet + merged
    )
    # Printable bytes map to themselves; the rest map, in order, to the characters starting at U+0100.
    char_to_byte = dict(
        zip(alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet))
    )
    return (
        {
            bytes(map(char_to_byte.get, token)): model["vocab"][token]
            for token in alphabet + merged
        }
        if is_compatible
        else None
    )
