import random
from collections.abc import Callable
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casetally.llm import queries
from casetally.llm.tasks import slice_by_size
from casetally.llm.token_counts import count_tokens, load_counter, compute_token_lengths
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample,
    tokenizer,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER_FILES = [SENTENCEPIECE_MODEL, "word_bpe_49k.json", "byte_bpe_50k.json"]

get_cached_counter = cache(lambda name: load_counter(tokenizer(name)))


@cache
def whole_count(name: str) -> Callable[[str], int]:
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer(name))
        return lambda text: len(processor.encode(text))
    reference_tokenizer = Tokenizer.from_file(tokenizer(name))
    return lambda text: len(reference_tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(
    text=st.text()
    | st.text("the ▁\n\r;1é日", max_size=60)
    | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    piece_chars=st.integers(1, 9),
)
def test_chunking_preserves_token_count(name, text, piece_chars):
    assert compute_token_lengths(get_cached_counter(name), [text], piece_chars) == [
        whole_count(name)(text)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_text_is_split_into_bounded_chunks(name):
    chunks = get_cached_counter(name).pieces(generate_text(random.Random(0), 5000), 100)
    assert max(len(chunk) for chunk, _ in chunks) < 120


def test_text_without_spaces_is_split_into_bounded_chunks():
    assert (
        max(
            len(chunk)
            for chunk, _ in get_cached_counter(SENTENCEPIECE_MODEL).pieces(
                "日本語" * 1000, 100
            )
        )
        < 120
    )


def test_batches_are_balanced_by_bytes():
    batches = slice_by_size(np.array([4, 4, 2, 25, 0, 9, 1, 1]), budget=10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


def test_counts_tokens_for_edge_case_long_and_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 300_000),
        "a" * 20_000,
        "twice",
        "twice",
    ]
    docs = with_clashing_columns(
        documents(spark, texts), "n_tokens", "n_bytes", "result"
    )
    counts_df = count_tokens(docs, tokenizer(SENTENCEPIECE_MODEL)).drop("text")
    assert to_sorted_tuples(counts_df, "doc_id", "n_bytes", "n_tokens", "result") == [
        (
            doc_id,
            len((text or "").encode()),
            whole_count(SENTENCEPIECE_MODEL)(text or ""),
            "mine",
        )
        for doc_id, text in enumerate(texts)
    ]
    assert count_tokens(
        docs.where("doc_id < 0"), tokenizer(SENTENCEPIECE_MODEL)
    ).isEmpty()


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="tiktoken"):
        load_counter(tokenizer("byte_bpe_50k.tiktoken"))


def test_report_matches_reference_tokenizer(spark, data_root):
    rows = to_sorted_tuples(
        sample(data_root / "sf0.001", "documents"), "doc_id", "text"
    )
    counts = [
        (doc_id, len(text.encode()), whole_count(SENTENCEPIECE_MODEL)(text))
        for doc_id, text in rows
    ]
    expected_rows = [(*row, row[2] > 4096) for row in counts]
    assert (
        to_sorted_tuples(queries.token_counts(spark, str(data_root / "sf0.001")))
        == expected_rows
    )
