import hashlib
import json
import random
import sys
from itertools import batched, pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casetally.llm import bpe, queries
from casetally.llm.backtracking import BacktrackingEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    sample,
    tokenizer,
    with_clashing_columns,
)
from tests.support import make_df, to_sorted_tuples

WORD_TOKENIZER = tokenizer("word_bpe_49k.json")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Codec, Tokenizer]:
    return bpe.Codec(tokenizer(request.param)), Tokenizer.from_file(
        tokenizer(request.param)
    )


def assert_same_as_library(tokenizer_pair, texts: list[str]) -> None:
    codec, reference = tokenizer_pair
    expected_ids = [
        enc.ids for enc in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected_ids
    assert codec.decoder.decode(ids).to_pylist() == reference.decode_batch(
        expected_ids, False
    )


def replay_merges(tokens: list[int], merges: list[tuple[int, int, int]]) -> list[int]:
    for left, right, merged in merges:
        while (left, right) in (pairs := list(pairwise(tokens))):
            index = pairs.index((left, right))
            tokens[index : index + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_encoder_matches_naive_bpe(seed):
    rng = random.Random(seed)
    merges, vocab = [], ["a", "b"]
    while len(merges) < 12:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (token := vocab[left] + vocab[right]) not in vocab and len(token) < 7:
            merges.append((left, right, len(vocab)))
            vocab.append(token)
    encoder = BacktrackingEncoder({"a": 0, "b": 1}, merges)
    for word in map("".join, product("ab", repeat=9)):
        assert encoder.encode(word) == replay_merges(
            list(map("ab".index, word)), merges
        )


def test_matches_reference_on_edge_cases_and_long_words(both):
    rng = random.Random(0)
    long_words = [
        "a" * 200_001,
        "".join(rng.choices("abcdeé", k=100_000)),
        "!" * 50_000,
    ]
    assert_same_as_library(
        both, [*EDGE_CASE_TEXTS[1:], *long_words, generate_text(rng, 50_000)]
    )


def test_matches_reference_on_latin_and_sampled_code_points(both):
    code_points = [
        *range(0x600),
        *range(0x600, 0xD800, 7),
        *range(0xE000, sys.maxunicode // 8, 7),
    ]
    snippets = (f"a{chr(code)}b {chr(code)}'s{chr(code)}1" for code in code_points)
    assert_same_as_library(both, list(map(" ".join, batched(snippets, 100))))


def test_matches_reference_on_plain_chunk_edge_cases(both):
    templates = (
        "{0}",
        "Ab{0}",
        "{0}b?!",
        "ab.{0}",
        "ab{0},",
        ".,{0}",
        "İ{0}.",
        "ab.'s{0}",
    )
    texts = [" ".join(templates).format(chr(code)) for code in range(0x250)]
    assert_same_as_library(both, texts)


@pytest.mark.parametrize("content", ["END", "etc.", "?!", ".END"])
def test_detects_added_token_inside_plain_chunk(content, tmp_path):
    reference = Tokenizer.from_file(WORD_TOKENIZER)
    path = str(tmp_path / "tokenizer.json")
    reference.add_special_tokens([content])
    reference.save(path)
    assert_same_as_library(
        (bpe.Codec(path), reference), ["theEND, fetc., what?! so.END END"]
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("aAé's 1\n\t ́Σ!"), min_size=1, max_size=5))
def test_matches_reference_on_arbitrary_texts(both, texts):
    assert_same_as_library(both, texts)


def test_full_cache_does_not_affect_output(both, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_BYTES", 1000)
    assert_same_as_library(
        both, [generate_text(random.Random(1), 2000).upper() + " new"]
    )


def test_round_trip_preserves_rows_and_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs = with_clashing_columns(
        documents(spark, texts), "token_ids", "decoded", "result"
    )
    result = bpe.decode(bpe.encode(docs, WORD_TOKENIZER), WORD_TOKENIZER)
    reference = Tokenizer.from_file(WORD_TOKENIZER)
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    actual = result.toArrow().sort_by("doc_id").to_pydict()
    assert actual["token_ids"] == expected_ids
    assert actual["decoded"] == reference.decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert (actual["text"], set(actual["result"])) == (texts, {"mine"})
    assert bpe.round_trip(docs.where("doc_id < 0"), WORD_TOKENIZER).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids = [None, [], [320, None, -1, 10**6, 320]]
    df = spark.createDataFrame(pa.table({"doc_id": [0, 1, 2], "token_ids": token_ids}))
    assert column(bpe.decode(df, WORD_TOKENIZER), "decoded") == ["", "", "a</w> a</w>"]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    docs = make_df(spark, "doc_id bigint", [(None,)]).selectExpr(
        "*", "STRING(X'61FF62') AS text"
    )
    expected = Tokenizer.from_file(WORD_TOKENIZER).encode("a�b").ids
    assert to_sorted_tuples(bpe.encode(docs, WORD_TOKENIZER).select("token_ids")) == [
        (expected,)
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(WORD_TOKENIZER).read_bytes())
    config["model"]["dropout"] = 0.1
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(str(path))


def test_report_matches_reference_tokenizer(spark, data_root):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    reference = Tokenizer.from_file(WORD_TOKENIZER)
    expected = []
    for doc_id, text in to_sorted_tuples(
        sample(data_root / "sf0.001", "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert (
        to_sorted_tuples(queries.token_digests(spark, str(data_root / "sf0.001")))
        == expected
    )
