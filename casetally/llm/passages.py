"""Passage splitting and vocabulary-free feature extraction."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from casetally.llm.columns import ASCII_WHITESPACE
from casetally.llm.hashing import WordSpans, combine

PASSAGE_WORDS = 64

_WORD_BUCKETS = 128
_LENGTH_BINS = 16
_REPEATED_NGRAMS = (1, 2, 3)
NUM_FEATURES = 256 + _WORD_BUCKETS + _LENGTH_BINS + len(_REPEATED_NGRAMS) + 1


@dataclass(frozen=True)
class PassageBags:
    """A document batch: one ``features`` row per passage, and passage counts in ``sizes``."""

    features: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def take(self, doc_indices: np.ndarray) -> Self:
        sizes = self.sizes[doc_indices]
        offsets = np.repeat(
            self.starts[doc_indices] - (np.cumsum(sizes) - sizes), sizes
        )
        return type(self)(self.features[offsets + np.arange(len(offsets))], sizes)

    @classmethod
    def joined(cls, batches: list[Self]) -> Self:
        features, sizes = zip(
            *((batch.features, batch.sizes) for batch in batches), strict=True
        )
        return cls(np.concatenate(features), np.concatenate(sizes))


def build_passage_bags(texts: pa.Array) -> PassageBags:
    """Split each text evenly into one or more passages of at most ``PASSAGE_WORDS`` words.

    A passage's features are normalized histograms of bytes, hashed words and word lengths, plus
    unigram, bigram and trigram repetition rates. A final feature measures how short the passage is,
    and thus how noisy the others are. A square-root transform stabilizes their variance.
    """
    words = WordSpans.split(texts, ASCII_WHITESPACE.encode())
    words_per_text = words.counts
    text_indices = words.owners
    bag_sizes = np.maximum(-(-words_per_text // PASSAGE_WORDS), 1)
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    num_passages = bag_sizes.sum()
    word_positions = (
        np.arange(len(text_indices))
        - (np.cumsum(words_per_text) - words_per_text)[text_indices]
    )
    passage_ids = (
        bag_starts[text_indices]
        + word_positions * bag_sizes[text_indices] // words_per_text[text_indices]
    )

    word_counts = np.bincount(passage_ids, minlength=num_passages)
    byte_offsets = np.append(words.starts, 0)[np.cumsum(word_counts) - word_counts]
    byte_offsets[bag_starts] = words.text_starts
    content = np.frombuffer(words.content, np.uint8)[: -WordSpans.PADDING]
    byte_counts = np.diff(byte_offsets, append=len(content))

    def build_histogram(
        rows: np.ndarray, values: np.ndarray, num_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_bins + values, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return (
            counts.astype(np.float32)
            / np.maximum(totals, 1).astype(np.float32)[:, None]
        )

    buckets = (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.intp)
    feature_blocks = [
        build_histogram(
            np.repeat(np.arange(num_passages), byte_counts), content, 256, byte_counts
        ),
        build_histogram(passage_ids, buckets, _WORD_BUCKETS, word_counts),
        build_histogram(
            passage_ids,
            np.minimum(words.lengths, _LENGTH_BINS) - 1,
            _LENGTH_BINS,
            word_counts,
        ),
        *(
            build_histogram(
                _find_repeated_ngram_passages(words.hashes, passage_ids, n),
                0,
                1,
                word_counts,
            )
            for n in _REPEATED_NGRAMS
        ),
        1 - build_histogram(passage_ids, 0, 1, np.full(num_passages, PASSAGE_WORDS)),
    ]
    return PassageBags(np.sqrt(np.hstack(feature_blocks)), bag_sizes)


def _find_repeated_ngram_passages(
    hashes: np.ndarray, passage_ids: np.ndarray, n: int
) -> np.ndarray:
    """Return the passage id of every ``n``-gram that repeats an earlier one in the same passage."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:num_ngrams]
    for offset in range(1, n):
        ngram_hashes = combine(ngram_hashes, hashes[offset : offset + num_ngrams])
    within_passage = passage_ids[:num_ngrams] == passage_ids[n - 1 :]
    keys = np.sort(
        (
            passage_ids[:num_ngrams] << 32
            | (ngram_hashes >> np.uint64(32)).astype(np.int64)
        )[within_passage]
    )
    return keys[1:][keys[1:] == keys[:-1]] >> 32
