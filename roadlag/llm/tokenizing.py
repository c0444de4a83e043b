"""Batch-encode texts with the tokenizers library, encoding each distinct word once when that yields the same ids.

In a plain byte-level tokenizer, no token spans the boundary before a word's leading space or line break, or between
a letter and following punctuation or whitespace. Texts can be split there and the pieces encoded independently.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadlag.llm.arrays import (
    counts_to_offsets,
    build_list_array,
    pack_strings,
    slice_batches,
    unpack_strings,
)

# The concatenated token ids of a batch of texts, and the offsets that delimit each text's ids.
EncodedBatch = tuple[np.ndarray, np.ndarray]

WORD_CACHE_SIZE = 1 << 18

_LATIN_WORD_PATTERN = r"^[ \n][A-Za-zÀ-ÖØ-öø-ž]+$"
_WORDS_PER_CALL = 64

# A byte-level vocabulary maps visible bytes to their Latin-1 characters, and the rest to code points from U+0100 up.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


class TokenizerDefinition(NamedTuple):
    """A tokenizer's JSON definition, which can be shipped to executors, and whether it is plain byte-level BPE."""

    text: str
    is_plain: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerDefinition":
        return cls.of(Path(path).read_text("utf-8"))

    @classmethod
    def of(cls, text: str) -> "TokenizerDefinition":
        return cls(text, _is_plain_byte_level_bpe(json.loads(text)))

    def load(self) -> Callable[[pa.Array], EncodedBatch]:
        """Return a function that encodes texts without truncation, padding or special tokens."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (
            _CachedWordEncoder(tokenizer)
            if self.is_plain
            else partial(_encode, tokenizer)
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(name)
            for name in ("type", "add_prefix_space", "use_regex")
        ]
        == ["ByteLevel", False, True]
        and model["type"] == "BPE"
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
        # Ġ encodes a space. Only whitespace tokens may contain a non-leading one.
        and not any("Ġ" in token.lstrip("ĠĊĉčÂł") for token in model["vocab"])
        # Ċ encodes a line break. Only whitespace tokens may contain one at all.
        and not any("Ċ" in token and token.strip("ĠĊĉčÂł") for token in model["vocab"])
        and all(
            re.fullmatch(r"<[\w|/]+>", added_token["content"], re.ASCII)
            and not (
                added_token["lstrip"]
                or added_token["rstrip"]
                or added_token["single_word"]
            )
            for added_token in config["added_tokens"]
        )
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> EncodedBatch:
    ids, offsets = array("I"), [0]
    for batch in slice_batches([pa.record_batch({"text": texts})], "text", 1 << 14):
        for encoding in tokenizer.encode_batch_fast(
            batch["text"].to_pylist(), add_special_tokens=False
        ):
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets)


class _CachedWordEncoder:
    """Encodes texts word by word, caching the token ids of the first words seen, which tend to be the common ones."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> EncodedBatch:
        data, text_offsets = unpack_strings(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pack_strings(data, word_offsets).dictionary_encode()
        encoded_words = self._ids_of(words.dictionary).take(words.indices)
        return (
            encoded_words.values.to_numpy(),
            encoded_words.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Build the hash table from the batch's distinct words (the small side) and probe it with the cached words.
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            np.asarray(matches.is_valid())
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_latin = np.asarray(
            pc.match_substring_regex(
                distinct_words.take(cache_misses), _LATIN_WORD_PATTERN
            ),
            bool,
        )
        words, ids = self._words, self._ids
        for indices, encode in (
            (cache_misses[~is_latin], _encode),
            (cache_misses[is_latin], _encode_latin_words),
        ):
            new_words = distinct_words.take(indices)
            cache_indices[indices] = len(words) + np.arange(len(new_words))
            words = pa.concat_arrays([words, new_words])
            ids = pa.concat_arrays(
                [ids, build_list_array(*encode(self._tokenizer, new_words))]
            )
        if len(words) <= WORD_CACHE_SIZE:
            self._words, self._ids = words, ids
        return ids.take(cache_indices)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), 1 << 16):
        chunk = data[start : start + (1 << 16) + 2]
        is_boundary[start + 1 : start + len(chunk) - 1] = _is_word_start(
            chunk[:-2], chunk[1:-1], chunk[2:]
        )
    # Don't treat the last byte of a text as the leading whitespace of the next text's first word.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_word_start(
    prev_byte: np.ndarray, byte: np.ndarray, next_byte: np.ndarray
) -> np.ndarray:
    def is_letter(data: np.ndarray) -> np.ndarray:
        return (data | 0x20) - ord("a") < 26

    # 0xC3 to 0xE0 are the UTF-8 lead bytes of U+00C0 to U+0FFF, a range with no whitespace characters.
    next_starts_word = is_letter(next_byte) | (
        (next_byte >= 0xC3) & (next_byte <= 0xE0)
    )
    # Bytes up to "." are punctuation, whitespace and control characters, which never occur in added tokens.
    return (((byte == ord(" ")) | (byte == ord("\n"))) & next_starts_word) | (
        is_letter(prev_byte) & (byte <= ord("."))
    )


def _encode_latin_words(tokenizer: Tokenizer, words: pa.Array) -> EncodedBatch:
    """Encode Latin-script words, many per call. They need no pre-tokenization, the library's slowest step."""
    data, offsets = unpack_strings(words)
    byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
    chunks = (
        byte_level_text[start:stop]
        for start, stop in pairwise([*offsets[::_WORDS_PER_CALL], offsets[-1]])
    )
    ids, _ = _encode(Tokenizer(tokenizer.model), pa.array(chunks, pa.large_string()))
    distinct_ids = np.flatnonzero(np.bincount(ids))
    token_bytes = np.zeros(ids.max(initial=0) + 1, np.int32)
    token_bytes[distinct_ids] = [
        len(tokenizer.id_to_token(token_id)) for token_id in distinct_ids.tolist()
    ]
    return ids, np.searchsorted(counts_to_offsets(token_bytes[ids]), offsets)
