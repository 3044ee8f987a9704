"""Tokenize texts with a ``tokenizers`` vocabulary, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import string
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hailscope.llm.batches import flatten_texts, slice_by_size

CACHE_BYTES = 128 * 2**20

_ENTRY_BYTES = 120
_WORDS_PER_SEQUENCE = 64
_BYTES_PER_BATCH = 2**16

_UNKNOWN, _SPACE, _BREAK, _ALPHANUMERIC, _PUNCTUATION, _VISIBLE = range(6)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if character in " \t\n\r":
        return _SPACE if character == " " else _BREAK
    if character in string.ascii_letters + string.digits:
        return _ALPHANUMERIC
    if character in string.punctuation:
        return _VISIBLE if character == "'" else _PUNCTUATION
    # All non-ASCII Unicode whitespace starts with one of these four UTF-8 lead bytes.
    return _VISIBLE if byte > 0xC1 and byte not in b"\xc2\xe1\xe2\xe3" else _UNKNOWN


def _is_word_boundary(before: int, current: int, after: int) -> bool:
    """Return whether the byte-level pre-tokenizer starts a word at the second of three bytes."""
    if current in (_SPACE, _BREAK):
        return after >= _ALPHANUMERIC
    follows_break = before == _BREAK and current >= _ALPHANUMERIC
    return follows_break or {before, current} == {_ALPHANUMERIC, _PUNCTUATION}


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_WORD_BOUNDARY_TABLE = bytes(
    _is_word_boundary(code // 36, code // 6 % 6, code % 6) for code in range(256)
)


class TextEncoder:
    """Computes ``Tokenizer.encode(text, add_special_tokens=False).ids`` several times faster.

    Byte-level BPE never merges tokens across pre-tokenizer word boundaries. Texts are therefore
    split wherever the pre-tokenizer is guaranteed to split, and the tokenizer only encodes words
    missing from a cache of size ``CACHE_BYTES``. Other tokenizer types fall back to encoding whole
    texts. Truncation and padding are disabled regardless of the settings in the tokenizer file.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._by_word = _words_are_independent(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

        # A byte-level token has one character for each byte it represents.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self.dtype = np.dtype("<u2" if max(sizes) < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each UTF-8 text as packed ``dtype`` values."""
        data, bounds = flatten_texts(texts)
        is_boundary = (
            self._word_starts(data, bounds)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        dict_array = words.dictionary_encode()
        encoded_words = pa.array(
            self._ids_of(dict_array.dictionary.to_pylist()), pa.large_binary()
        )
        ids, word_bounds = flatten_texts(encoded_words.take(dict_array.indices))
        text_offsets = word_bounds[np.searchsorted(offsets, bounds)].tolist()
        return [ids[start:end] for start, end in pairwise(text_offsets)]

    def _word_starts(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        byte_classes = np.frombuffer(
            b"\0" + data.translate(_BYTE_CLASSES) + b"\0\0", np.uint8
        )
        codes = byte_classes[:-2] * 36 + byte_classes[1:-1] * 6 + byte_classes[2:]
        is_boundary = np.frombuffer(
            bytearray(codes).translate(_WORD_BOUNDARY_TABLE), bool
        )
        # Don't split at a text's last byte, because its lookahead byte belongs to the next text.
        is_boundary[bounds - 1] = False
        # Added tokens change how preceding whitespace is split, so don't split texts containing one.
        for token in filter(data.__contains__, self._added):
            for start, end in pairwise(bounds.tolist()):
                is_boundary[start:end] &= data.find(token, start, end) < 0
        return is_boundary

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if self._cached_bytes > CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        cached = list(map(self._cache.get, words))
        misses = [word for word, ids in zip(words, cached, strict=True) if ids is None]
        sizes = np.fromiter(map(len, misses), np.int64)
        batches = (
            self._encoded(misses[chunk])
            for chunk in slice_by_size(sizes, _BYTES_PER_BATCH)
        )
        encoded = list(chain.from_iterable(batches))
        self._cache.update(zip(misses, encoded, strict=True))
        self._cached_bytes += (
            sizes.sum() + sum(map(len, encoded)) + _ENTRY_BYTES * len(encoded)
        )
        encoded_iter = iter(encoded)
        return [next(encoded_iter) if ids is None else ids for ids in cached]

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        texts = [word.decode(errors="replace") for word in words]
        if not self._by_word:
            return [
                np.array(encoding.ids, self.dtype).tobytes()
                for encoding in encode(texts)
            ]
        # Per-call overhead costs as much as encoding a word, so batch words into sequences.
        step = _WORDS_PER_SEQUENCE
        sequences = [
            texts[start : start + step] for start in range(0, len(texts), step)
        ]
        encodings = encode(sequences, is_pretokenized=True)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        word_ends = np.cumsum([0, *map(len, map(str.encode, texts))])
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), word_ends, side="right"
        )
        data = ids.tobytes()
        return [
            data[start:end]
            for start, end in pairwise((token_offsets * ids.itemsize).tolist())
        ]


def _words_are_independent(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    context_flags = ("lstrip", "rstrip", "single_word")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
    )
