"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library.

Words recur throughout a corpus, and a byte-level tokenizer never merges across word boundaries. Each task therefore
tokenizes a word once, caches the result, and builds each text's ids by concatenating the cached ids.
"""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 << 20


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _make_byte_mask(string.ascii_letters.encode())
_PUNCTUATION = _make_byte_mask(string.punctuation.encode())
# Bytes that can start a whitespace character in UTF-8.
_POSSIBLE_SPACE_MASK = _make_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file, by default from ``$TOKENIZER_DIR``. The contents are shipped to executors with tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Caching encoder that matches the tokenizer's output on full texts. Special tokens are not added or recognized."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _uses_byte_level_pretokenizer(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """Return each text's token ids as a byte buffer of :data:`ID_TYPE` values. Texts must not be null."""
        data, text_offsets = _to_bytes_and_offsets(texts.cast(pa.large_binary()))
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        # Don't treat a text's trailing whitespace as preceding the first word of the next text.
        is_boundary[np.maximum(text_offsets - 1, 0)] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(word_offsets) - 1,
            [None, *map(pa.py_buffer, (word_offsets, data))],
        )
        ids, id_offsets = _to_bytes_and_offsets(self._ids_of(words))
        output_offsets = id_offsets[
            np.searchsorted(word_offsets, text_offsets)
        ].tolist()
        return [
            ids.data[start:stop]
            for start, stop in zip(output_offsets, output_offsets[1:])
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Dictionary encoding assigns indices in order of first occurrence, so cached words keep their indices.
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = (
            self._ask(word)
            for word in dict_array.dictionary[num_cached:].to_numpy(
                zero_copy_only=False
            )
        )
        self._words, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, pa.array(new_ids, self._ids.type)]
        )
        return self._ids.take(dict_array.indices[num_cached:])

    def _ask(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Return whether the tokenizer splits text with the standard byte-level regex and no other preprocessing."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_non_special_tokens = not all(
        token["special"] for token in config["added_tokens"]
    )
    return uses_byte_level_regex and not (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_non_special_tokens
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the byte-level regex always splits, regardless of the wider context.

    These are before the last space preceding a word, on both sides of the last newline preceding a word, and between a
    letter and punctuation.
    """
    precedes_word = ~_POSSIBLE_SPACE_MASK[data[1:]]
    is_last_space, is_last_newline = (
        (data[:-1] == ord(char)) & precedes_word for char in " \n"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_last_space | is_last_newline
    is_boundary[1:-1] |= is_last_newline | (_LETTER[data[:-1]] & _PUNCTUATION[data[1:]])
    return is_boundary


def _to_bytes_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
