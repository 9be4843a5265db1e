import random
from collections import defaultdict

import pytest

from casetally.llm import line_dedup, queries
from casetally.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    expected,
    sample,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples


def reference_line_dedup(texts, min_documents, min_chars, keep_first) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    lines_by_doc = [(text or "").split("\n") for text in texts]
    occurrences_by_line = defaultdict(list)
    for doc_id, lines in enumerate(lines_by_doc):
        for position, line in enumerate(lines):
            occurrences_by_line[normalize_line(line)].append((doc_id, position))
    dropped = {
        occurrence
        for text, occurrences in occurrences_by_line.items()
        if len(text) >= min_chars
        and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    rows = []
    for doc_id, lines in enumerate(lines_by_doc):
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        rows.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return rows


def outcome(result) -> list[tuple]:
    return to_sorted_tuples(result, "doc_id", "n_lines", "n_dropped", "kept_text")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return a skewed corpus with a hot line, varied line frequencies and one 50,000-line text."""
    rng = random.Random(0)
    variants = [
        "Hot",
        " hOT\r",
        "\thot\f",
        "hot\xa0",
        "Été",
        "été",
        "ÉTé",
        "",
        " ",
        "x",
    ]

    def generate_line() -> str:
        return rng.choice([rng.choice(variants), f"line {int(rng.paretovariate(0.5))}"])

    short_texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12)))
        for _ in range(1200)
    ]
    long_text = "\n".join(
        generate_line() if n % 700 < 70 else f"own {n}" for n in range(50_000)
    )
    return [*EDGE_CASE_TEXTS, *short_texts, long_text]


@pytest.mark.parametrize("rules", [(10, 1, False), (2, 3, True)])
def test_matches_brute_force_reference(spark, texts, rules):
    assert outcome(
        drop_common_lines(documents(spark, texts), *rules)
    ) == reference_line_dedup(texts, *rules)


def test_threshold_counts_documents_not_occurrences(spark):
    texts = [f"{n}\nin ten\nin nine\nin nine" for n in range(9)] + ["IN TEN "]
    result = outcome(drop_common_lines(documents(spark, texts)))
    assert (result[0], result[9]) == ((0, 4, 1, "0\nin nine\nin nine"), (9, 1, 1, ""))


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    lines = ["shared" if n in (1, 191) else str(n) for n in range(1000)]
    bitmaps = build_keep_bitmaps(
        documents(spark, ["\n".join(lines), "shared", "other"]), min_documents=2
    )
    assert to_sorted_tuples(bitmaps, "doc_id", "keep") == [
        (0, [{"word": 0, "bits": ~2}, {"word": 2, "bits": 2**63 - 1}]),
        (1, [{"word": 0, "bits": ~1}]),
    ]


def test_hot_line_is_distributed_across_shards(spark):
    lines = line_dedup._hash_lines(documents(spark, ["hot"] * 5000), min_chars=1)
    shard_sizes = (
        line_dedup._shard_hot_lines(lines, min_documents=10).groupBy("shard").count()
    )
    assert max(to_sorted_tuples(shard_sizes, "count")) < (250,)


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    rows = [(None, "a\nb"), (None, "a\nc"), (1, "a"), *[(2, "d")] * 3]
    column_names = ("match", "keep", "text_hash", "position", "n_lines")
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows), *column_names
    )
    result = drop_common_lines(docs, min_documents=3).toArrow()
    expected_rows = [
        (None, 2, 1, "b"),
        (None, 2, 1, "c"),
        (1, 1, 1, ""),
        *[(2, 1, 0, "d")] * 3,
    ]
    assert outcome(result) == expected_rows
    assert set(to_sorted_tuples(result, *column_names[:-1])) == {("mine",) * 4}


def test_empty_table(spark):
    assert drop_common_lines(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    expected_table = expected(
        "common_line_removal", documents=sample(sf_dir, "documents")
    )
    assert_same_rows(queries.common_line_removal(spark, str(sf_dir)), expected_table)
