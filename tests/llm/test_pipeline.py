import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from casetally.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    sample,
    tokenizer,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


def run_stages_separately(spark, input_table: pa.Table, folder) -> list[pa.Table]:
    docs = spark.createDataFrame(input_table)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(folder)))
        results.append(docs.toArrow())
    return results


def test_each_stage_produces_expected_output(spark, folder):
    input_table = sample(folder, "documents")
    first_row = input_table.slice(0, 1).to_pylist()[0]
    near_duplicate = first_row | {
        "doc_id": len(input_table),
        "text": first_row["text"].replace(" ", "\t", 1),
    }
    input_table = pa.concat_tables(
        [input_table, pa.Table.from_pylist([near_duplicate], input_table.schema)]
    )
    filtered, cleaned, deduplicated, mixed, tokenized = run_stages_separately(
        spark, input_table, folder
    )
    for result in (filtered, cleaned, deduplicated, mixed):
        assert result.column_names == input_table.column_names
        assert result.schema.types == input_table.schema.types
        assert all(
            len(text) == n_chars
            for text, n_chars in to_sorted_tuples(result, "text", "n_chars")
        )

    labels = sample(folder, "labels")
    counts_before = Counter(to_sorted_tuples(labels, "quality"))
    counts_after = Counter(to_sorted_tuples(filtered.join(labels, "doc_id"), "quality"))
    assert counts_after[1,] >= 0.99 * counts_before[1,]
    assert counts_after[0,] <= 0.05 * counts_before[0,]

    line_counts = Counter(
        line
        for (text,) in to_sorted_tuples(cleaned, "text")
        for line in set(text.splitlines())
    )
    assert (len(cleaned), max(line_counts.values()) < 10) == (len(filtered), True)
    assert (
        len(set(to_sorted_tuples(deduplicated, "text")))
        == len(deduplicated)
        < len(set(to_sorted_tuples(cleaned, "text")))
    )

    assert set(Counter(to_sorted_tuples(mixed, "doc_id")).values()) == {1, 2, 3}
    word_counts = [
        len(" ".join(table["text"].to_pylist()).split())
        for table in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=10)

    reference_tokenizer = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    expected_rows = sorted(
        (doc_id, reference_tokenizer.encode(text).ids)
        for doc_id, text in to_sorted_tuples(mixed, "doc_id", "text")
    )
    assert to_sorted_tuples(tokenized, "doc_id", "token_ids") == expected_rows
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, str(folder))
    ) == to_sorted_tuples(tokenized)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 100_000)]
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
    ] * 2 + [{}]
    input_table = pa.Table.from_pylist(rows, sample(folder, "documents").schema)
    docs = with_clashing_columns(
        spark.createDataFrame(input_table), "score", "kept_text", "size", "rows"
    )
    expected_counts = dict.fromkeys(["line_dedup", "bpe_encoding"], len(rows))
    expected_counts["simhash_near_dedup"] = len(texts) - 2
    result = stage(spark, docs, str(folder)).toArrow()
    assert len(result) == expected_counts.get(name, len(result))
    assert "score" not in result.column_names
    assert stage(spark, docs.limit(0), str(folder)).isEmpty()
