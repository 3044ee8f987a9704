"""Split texts into words stored as offsets into one buffer, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_intdigest

from hailscope.llm.batches import mix64

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)
).lower()

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """Words in UTF-8 texts: runs of ASCII alphanumerics and non-ASCII characters, A-Z lowercased.

    Words are indexed across all texts: text ``i`` covers indices ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        self._eight_bytes = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=(1,)
        )
        is_word_byte = np.frombuffer(self._data, np.uint8) != 0x20
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.first = np.searchsorted(
            self._starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word at ``indices``."""
        starts = self._starts[indices]
        ends = self._ends[indices]
        lengths = ends - starts
        hashes = mix64(
            self._eight_bytes[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        over_8_bytes = np.flatnonzero(lengths > 8)
        suffixes = self._eight_bytes[ends[over_8_bytes] - 8]
        hashes[over_8_bytes] = mix64(
            mix64(hashes[over_8_bytes] + lengths[over_8_bytes].view(np.uint64))
            + suffixes
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = zip(
            starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist(), strict=True
        )
        hashes[over_16_bytes] = [
            xxh64_intdigest(self._data[start:end]) for start, end in spans
        ]
        return hashes

    def phrase(self, start: int, length: int) -> bytes:
        """Return ``length`` consecutive words from ``start``, joined by single spaces."""
        return b" ".join(
            self._data[self._starts[start] : self._ends[start + length - 1]].split()
        )

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word at ``indices``."""
        return np.searchsorted(self.first, indices, side="right") - 1
