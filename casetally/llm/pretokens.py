"""Finding the words that a byte-level ``tokenizer.json`` hands to its byte-pair model."""

import json
import re

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Normalizers that tokenizers with an end-of-word suffix apply before splitting.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Printable Latin text is already NFC, with the same casing and classes in every Unicode version.
_is_latin = re.compile("[!-~\xa1-\u024f]*").fullmatch
# These tokenizers' usual pattern: contractions, letter runs, single digits and runs of symbols.
_STANDARD_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Most chunks of prose are Latin-1 letters with optional trailing punctuation.
_SIMPLE_CHUNK_PATTERN = "^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[.,;:!?]*)$"


class WordSplitter:
    """Splits text into chunks at word boundaries, so each chunk only needs pre-tokenizing once.

    Uses the ``tokenizers`` normalizer and pre-tokenizer because their Unicode tables differ from
    Python's. The tables agree on Latin chunks, where a regular expression is several times faster.
    """

    def __init__(self, config: dict) -> None:
        empty_model_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_model_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_blanks = not self._pre_tokenize(self._normalize(" \n"))
        self._find_latin_words = None
        self._splits_plain_chunks = False
        if (config["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALIZERS:
            match config["pre_tokenizer"].get("pretokenizers"):
                case [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {"type": "ByteLevel", "use_regex": False},
                ]:
                    self._find_latin_words = regex.compile(pattern).findall
                    self._splits_plain_chunks = (
                        pattern == _STANDARD_WORD_PATTERN
                        and not any(
                            re.match(_SIMPLE_CHUNK_PATTERN, added_token["content"])
                            for added_token in config["added_tokens"]
                        )
                    )

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split on whitespace if the tokenizer drops it, otherwise before a space after a word."""
        if self._drops_blanks:
            return pc.ascii_split_whitespace(texts)
        delimiter, binary_texts = b"\xff", texts.cast(
            pa.binary()
        )  # 0xFF never occurs in UTF-8.
        delimited = pc.replace_substring_regex(
            binary_texts, "([[:alnum:]]) ", rb"\1%b " % delimiter
        )
        return pc.split_pattern(delimited, delimiter).cast(pa.list_(pa.string()))

    def leading_words(self, chunks: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split simple chunks into normalized leading words and remainders in one vectorized pass.

        Any other chunk yields an empty word and is returned unchanged as the remainder.
        """
        if not self._splits_plain_chunks:
            return pa.repeat("", len(chunks)), chunks
        words, punctuation = pc.extract_regex(chunks, _SIMPLE_CHUNK_PATTERN).flatten()
        return pc.utf8_lower(words).fill_null(""), pc.coalesce(punctuation, chunks)

    def words(self, chunk: str) -> list[str]:
        if self._find_latin_words and _is_latin(chunk):
            return self._find_latin_words(chunk.lower())
        normalized = self._normalize(chunk)
        return [
            normalized[start:end] for _, (start, end) in self._pre_tokenize(normalized)
        ]
