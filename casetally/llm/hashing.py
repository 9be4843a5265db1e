"""Vectorized word splitting and hashing for Arrow batches."""

from dataclasses import dataclass
from functools import cache, cached_property
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa

from casetally.llm.tasks import as_bytes

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to uint64 values. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in _MIX_ROUNDS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def combine(first: np.ndarray, second: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * np.uint64(_GOLDEN_GAMMA) + second, seed)


@cache
def _build_word_byte_mask(separators: bytes) -> bytes:
    return bytes(byte not in separators for byte in range(256))


@dataclass(frozen=True)
class WordSpans:
    """A batch's words as byte spans of ``content``. ``owners`` holds each word's text index."""

    # Trailing spaces that keep an eight-byte read from the start of any word in bounds.
    PADDING: ClassVar[int] = 8

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> Self:
        """Split texts into words on the ``separators`` bytes, which must include a space."""
        encoded_texts = as_bytes(texts)
        content = b" ".join([*encoded_texts, b" " * cls.PADDING])
        is_word_byte = np.frombuffer(
            content.translate(_build_word_byte_mask(separators)), np.bool_
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])
        word_counts = np.diff(np.searchsorted(starts, text_starts))
        text_indices = np.repeat(np.arange(len(encoded_texts)), word_counts)
        return cls(content, starts, ends - starts, text_indices, text_starts[:-1])

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.owners, minlength=len(self.text_starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word, computed in eight-byte blocks."""
        hashes = mix64(self.prefixes(8))
        extra_blocks = (self.lengths - 1) // 8
        word_indices = np.repeat(np.arange(len(extra_blocks)), extra_blocks)
        offsets = 8 * (
            1
            + np.arange(len(word_indices))
            - (np.cumsum(extra_blocks) - extra_blocks)[word_indices]
        )
        blocks = self._read(
            self.starts[word_indices] + offsets,
            np.minimum(self.lengths[word_indices] - offsets, 8),
        )
        np.add.at(hashes, word_indices, combine(offsets.astype(np.uint64), blocks))
        return hashes

    def prefixes(self, num_bytes: int) -> np.ndarray:
        """Pack up to ``num_bytes`` (at most 8) leading bytes of each word into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, num_bytes))

    def _read(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        return sliding_view[offsets] << (64 - 8 * lengths).astype(np.uint64)
