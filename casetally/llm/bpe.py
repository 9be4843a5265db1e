"""Encoding documents to byte-pair tokens and back, with a byte-level ``tokenizer.json``.

A word's tokens come from the backtracking encoder, and decoding gathers byte ranges from a table of
offsets. Nothing is shuffled, and the only broadcast is the tokenizer file.
"""

import gc
import json
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from casetally.llm.backtracking import BacktrackingEncoder
from casetally.llm.columns import text_or_empty
from casetally.llm.pretokens import WordSplitter
from casetally.llm.tasks import as_strings, batch_by_size, with_computed_columns

# Each distinct chunk of a batch is encoded once, so larger batches are cheaper.
BATCH_BYTES = 4 << 20
MEMO_BYTES = 64 << 20

_CACHE_ENTRY_OVERHEAD = 130
# Byte-level alphabet: printable bytes map to themselves, the rest to code points from U+0100 up.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_SYMBOL_TO_BYTE = dict(enumerate(_UNPRINTABLE, start=256))
_BYTE_TO_SYMBOL = {byte: symbol for symbol, byte in _SYMBOL_TO_BYTE.items()}
# Added to a symbol's code point to mark it as the last symbol of a word.
_END_OF_WORD_OFFSET = 0x400


class _BoundedCache(dict[str, bytes]):
    """Memoization cache with a memory limit.

    When full, it evicts the newest quarter, because the words seen first tend to be most frequent.
    """

    def __init__(self, func: Callable[[str], bytes]) -> None:
        self._compute, self._bytes = func, 0

    def __missing__(self, key: str) -> bytes:
        if self._bytes > MEMO_BYTES:
            while self._bytes > MEMO_BYTES * 3 // 4:
                self._bytes -= sum(map(len, self.popitem()), _CACHE_ENTRY_OVERHEAD)
        value = self[key] = self._compute(key)
        self._bytes += len(key) + len(value) + _CACHE_ENTRY_OVERHEAD
        return value


class TextEncoder:
    """Encodes text to token ids. Intermediate ids are packed as int32 for cheap concatenation."""

    def __init__(self, config: dict) -> None:
        self._marks_word_ends = bool(config["model"].get("end_of_word_suffix"))
        self._encoder = _build_word_encoder(config["model"])
        self._splitter = WordSplitter(config)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._word_ids = _BoundedCache(self._encode_word).__getitem__

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)
        if self._marks_word_ends and symbols:
            symbols = symbols[:-1] + chr(ord(symbols[-1]) + _END_OF_WORD_OFFSET)
        return array("i", self._encoder.encode(symbols)).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        if not self._added_token.search(chunk):
            return b"".join(map(self._word_ids, self._splitter.words(chunk)))
        if chunk in self._added:
            return array("i", [self._added[chunk]]).tobytes()
        return b"".join(map(self._encode_chunk, self._added_token.split(chunk)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = self._splitter.chunks(pa.array(as_strings(texts), pa.string()))
        dict_encoded = chunks.flatten().dictionary_encode()
        words, remainders = self._splitter.leading_words(dict_encoded.dictionary)
        packed_ids = pc.binary_join_element_wise(
            _map_distinct_values(self._word_ids, words),
            _map_distinct_values(self._encode_chunk, remainders),
            b"",
        )
        packed_by_text = pa.ListArray.from_arrays(
            chunks.offsets, packed_ids.take(dict_encoded.indices)
        )
        encoded_texts = pc.binary_join(packed_by_text, b"").to_pylist()
        ids = np.frombuffer(b"".join(encoded_texts), np.int32)
        offsets = np.cumsum([0, *map(len, encoded_texts)]) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _map_distinct_values(func: Callable[[str], bytes], values: pa.Array) -> pa.Array:
    dict_encoded = values.dictionary_encode()
    distinct_values = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array(list(map(func, distinct_values)), pa.binary()).take(
        dict_encoded.indices
    )


def _build_word_encoder(model: dict) -> BacktrackingEncoder:
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix")
    alphabet = {symbol: token for symbol, token in vocab.items() if len(symbol) == 1}
    if suffix:
        alphabet |= {
            chr(ord(symbol) + _END_OF_WORD_OFFSET): vocab[symbol + suffix]
            for symbol in alphabet
        }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return BacktrackingEncoder(alphabet, merges)


class TextDecoder:
    """Decodes token ids to text. Token ``n`` is bytes ``offsets[n]:offsets[n + 1]`` of a buffer."""

    def __init__(self, config: dict) -> None:
        to_bytes = _symbols_to_bytes if config["decoder"] else str.encode
        self._separator = pa.scalar(
            b"" if config["decoder"] else b" ", pa.large_binary()
        )
        token_to_bytes = {
            token: to_bytes(text) for text, token in config["model"]["vocab"].items()
        }
        token_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        entries = [
            token_to_bytes.get(token, b"") for token in range(max(token_to_bytes) + 1)
        ]
        offsets = np.cumsum([0, *map(len, entries)], dtype=np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(entries))]
        self._table = pa.Array.from_buffers(pa.large_binary(), len(entries), buffers)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        return pa.concat_arrays(
            [self._decode(batch) for batch in batch_by_size(token_ids)]
        )

    def _decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self._table))
        offsets = token_ids.offsets.to_numpy()
        valid_offsets = np.concatenate([[0], np.cumsum(is_valid)])[offsets - offsets[0]]
        tokens = pa.LargeListArray.from_arrays(
            valid_offsets, self._table.take(ids[is_valid])
        )
        return pa.array(
            as_strings(pc.binary_join(tokens, self._separator)), pa.string()
        )


def _symbols_to_bytes(token: str) -> bytes:
    return token.translate(_SYMBOL_TO_BYTE).encode("latin-1", errors="replace")


class Codec:
    """Encoder and decoder for a tokenizer file, each built lazily once per Python worker."""

    def __init__(self, tokenizer_path: str) -> None:
        self._content = Path(tokenizer_path).read_bytes()
        _check_supported(json.loads(self._content))

    @cached_property
    def encoder(self) -> TextEncoder:
        gc.collect()  # Free any previous job's encoder, which a reference cycle keeps alive.
        return TextEncoder(json.loads(self._content))

    @cached_property
    def decoder(self) -> TextDecoder:
        return TextDecoder(json.loads(self._content))


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    pre_tokenizer = json.dumps(config["pre_tokenizer"])
    if model.get("type") != "BPE" or "ByteLevel" not in pre_tokenizer:
        raise ValueError("not a byte-level BPE tokenizer")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported = [option for option in options if model.get(option)]
    if '"add_prefix_space": true' in pre_tokenizer:
        unsupported.append("add_prefix_space")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the {decoder['type']} decoder")
    for token in config["added_tokens"]:
        is_context_dependent = (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )
        is_normalized = token["normalized"] and config["normalizer"]
        if is_context_dependent or is_normalized or re.search(r"\s", token["content"]):
            unsupported.append(f"the added token {token['content']!r}")
    if unsupported:
        raise ValueError(f"not supported: {', '.join(unsupported)}")


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Broadcast[Codec]:
    return df.sparkSession.sparkContext.broadcast(Codec(tokenizer_path))


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, without adding special tokens, truncating or padding.

    A special token that appears in the text is encoded as its id. Null or empty text has no tokens.
    """
    codec = _broadcast_codec(docs_df, tokenizer_path)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"token_ids": codec.value.encoder.encode(texts)}

    return with_computed_columns(
        docs_df, text_or_empty(), encode_batch, {"token_ids": "array<int>"}, BATCH_BYTES
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens.

    If the tokenizer file has no decoder, the raw token strings are joined with spaces. Null and
    unknown ids are skipped, and a null array decodes to an empty string.
    """
    codec = _broadcast_codec(df, tokenizer_path)

    def decode_batch(token_ids: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": codec.value.decoder.decode(token_ids)}

    return with_computed_columns(
        df, coalesce("token_ids", F.array()), decode_batch, {"decoded": "string"}
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""
    codec = _broadcast_codec(docs_df, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> dict[str, pa.Array]:
        token_ids = codec.value.encoder.encode(texts)
        return {
            "token_ids": token_ids,
            "decoded": codec.value.decoder.decode(token_ids),
        }

    output_types = {"token_ids": "array<int>", "decoded": "string"}
    return with_computed_columns(
        docs_df, text_or_empty(), round_trip_batch, output_types, BATCH_BYTES
    )
