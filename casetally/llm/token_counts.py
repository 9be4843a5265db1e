"""Token counting without retaining the tokens.

Texts are split into chunks at boundaries that no token can span, and the chunks are encoded in
batches of similar byte size. Tokenizer memory therefore scales with the batch size rather than the
longest text, and only the counts are returned from Python.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casetally.llm.columns import text_or_empty
from casetally.llm.tasks import as_strings, slice_by_size, with_computed_columns

PIECE_CHARS = 2048
ENCODED_BYTES_PER_BATCH = 256 << 10


class TokenCounter(Protocol):
    def pieces(self, text: str, chunk_size: int) -> Iterator[tuple[str, int]]:
        """Yield chunks of about ``chunk_size`` characters, each with a token count to subtract."""

    def lengths(self, chunks: list[str]) -> list[int]:
        """Return the number of tokens in each chunk."""


class SentencePieceCounter:
    """Token counter backed by a SentencePiece ``.model`` file.

    Splitting between two characters is safe if they are not adjacent in any vocabulary entry.
    SentencePiece prepends a space to every input, so chunks after the first are prefixed with a
    sentinel (``LEAD``) that absorbs the space and never merges; its tokens are subtracted. Texts
    are not split if the model normalizes, collapses whitespace or merges unknown characters, since
    those operations can span any boundary.
    """

    LEAD = "\U0010fffd"
    # Detects normalization of case, ligatures, combining marks and whitespace runs.
    PROBE = " Aﬁé  \t\n "

    def __init__(self, model: bytes) -> None:
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _lead_tokens(self) -> list[int]:
        return self._processor.encode(self.LEAD)

    @cached_property
    def _can_cut(self) -> bool:
        processor = self._processor
        preserves_text = processor.normalize(self.PROBE) == f" {self.PROBE}".replace(
            " ", "▁"
        )
        return preserves_text and processor.is_byte(self._lead_tokens[-1])

    @cached_property
    def _joinable(self) -> frozenset[str]:
        vocabulary = map(self._processor.id_to_piece, range(len(self._processor)))
        return frozenset(a + b for token in vocabulary for a, b in pairwise(token))

    def pieces(self, text: str, chunk_size: int) -> Iterator[tuple[str, int]]:
        start = 0
        end = chunk_size if self._can_cut else len(text)
        prefix, overhead = "", 0
        while end < len(text):
            if text[end - 1 : end + 1].replace(" ", "▁") in self._joinable:
                end += 1
                continue
            yield prefix + text[start:end], overhead
            prefix = self.LEAD
            overhead = len(self._lead_tokens)
            start, end = end, end + chunk_size
        yield prefix + text[start:], overhead

    def lengths(self, chunks: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(chunks, num_threads=1)))


class JsonCounter:
    """Token counter backed by a Hugging Face ``.json`` tokenizer, without truncation or padding.

    Byte-level pre-tokenizers end a token where a space follows a letter or digit, so texts are
    split there. Texts are not split for other tokenizers.
    """

    WORD_END = re.compile(r"(?<=[^\W_]) ")

    def __init__(self, definition: bytes) -> None:
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _can_cut(self) -> bool:
        definition = json.loads(self._definition)
        if "ByteLevel" not in json.dumps(definition["pre_tokenizer"]):
            return False
        if any(
            " " in token["content"] or token["rstrip"]
            for token in definition["added_tokens"]
        ):
            return False
        return self._pre_tokens("a b") == self._pre_tokens("a") + self._pre_tokens(" b")

    def _pre_tokens(self, text: str) -> list[str]:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            token for token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def pieces(self, text: str, chunk_size: int) -> Iterator[tuple[str, int]]:
        start = 0
        while self._can_cut and (
            boundary := self.WORD_END.search(text, start + chunk_size)
        ):
            yield text[start : boundary.start()], 0
            start = boundary.start()
        yield text[start:], 0

    def lengths(self, chunks: list[str]) -> list[int]:
        return list(
            map(
                len, self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            )
        )


def load_counter(tokenizer_path: str) -> TokenCounter:
    path = Path(tokenizer_path)
    counter_classes = {".model": SentencePieceCounter, ".json": JsonCounter}
    if path.suffix not in counter_classes:
        raise ValueError(f"expected a .model or .json tokenizer, not {path.name}")
    return counter_classes[path.suffix](path.read_bytes())


def compute_token_lengths(
    counter: TokenCounter, texts: list[str], chunk_size: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    chunked_texts = (counter.pieces(text, chunk_size) for text in texts)
    indexed_chunks = [
        (text_index, *chunk)
        for text_index, text_chunks in enumerate(chunked_texts)
        for chunk in text_chunks
    ]
    text_indexes, chunks, overheads = map(list, zip(*indexed_chunks, strict=True))
    lengths = -np.array(overheads, np.int64)
    byte_sizes = np.array([len(chunk.encode()) for chunk in chunks])
    for batch_slice in slice_by_size(byte_sizes, ENCODED_BYTES_PER_BATCH):
        lengths[batch_slice] += counter.lengths(chunks[batch_slice])
    return np.bincount(text_indexes, lengths).astype(np.int64)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_size: int = PIECE_CHARS
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, without adding BOS, EOS or other special tokens.

    The tokenizer file is read once and broadcast; its size is bounded by the vocabulary. Null and
    empty texts have 0 bytes and 0 tokens. ``chunk_size`` (in characters) never affects the counts:
    a span of text with no safe boundary is encoded as a single chunk.
    """
    counter = docs.sparkSession.sparkContext.broadcast(load_counter(tokenizer_path))

    def count_batch_tokens(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "n_tokens": pa.array(
                compute_token_lengths(counter.value, as_strings(texts), chunk_size)
            )
        }

    with_byte_counts = docs.withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("long")
    )
    return with_computed_columns(
        with_byte_counts, text_or_empty(), count_batch_tokens, {"n_tokens": "bigint"}
    )
