import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from casetally.llm import queries
from casetally.llm.quality_rules import (
    LikelihoodRatio,
    apply_quality_rules,
    with_ngram_buckets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    sample,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_MODEL = LikelihoodRatio((0.0,))


def reference_quality_metrics(text: str | None) -> tuple:
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text_bytes.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", " \n"], k=n)) for n in range(120)
    ]
    at_repeat_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    long_texts = [generate_text(rng, 200_000), "again and\n" * 50_000]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *long_texts,
        at_repeat_threshold,
        at_repeat_threshold,
        at_repeat_threshold[:-3],
    ]
    docs = with_clashing_columns(documents(spark, texts), "digest", "n_words", "kept")
    result = apply_quality_rules(docs, NEUTRAL_MODEL).drop("text").toArrow()
    assert to_sorted_tuples(result, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert [kept for _, kept in to_sorted_tuples(result, "doc_id", "kept")[-3:]] == [
        True,
        True,
        False,
    ]
    assert set(to_sorted_tuples(result, "digest")) == {("mine",)}


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    rng = random.Random(1)
    docs = documents(
        spark, ["", "one, two?!", *(generate_text(rng, 30) for _ in range(20))]
    )
    bucket_rows = to_sorted_tuples(with_ngram_buckets(docs, 64, col("doc_id")))
    buckets_by_doc = [
        [bucket for doc_id, bucket in bucket_rows if doc_id == n] for n in range(22)
    ]
    assert [len(buckets) for buckets in buckets_by_doc[:3]] == [0, 2 + 1 + 1, 30 + 29]
    raw_counts, trusted_counts = (
        Counter(bucket for buckets in subset for bucket in buckets)
        for subset in (buckets_by_doc, buckets_by_doc[:8])
    )

    def compute_log_ratio(bucket: int) -> float:
        return math.log(
            (trusted_counts[bucket] + 2)
            / (raw_counts[bucket] * trusted_counts.total() / raw_counts.total() + 2)
        )

    model = LikelihoodRatio.fit(docs, col("doc_id") < 8, buckets=64)
    expected_scores = [
        sum(map(compute_log_ratio, buckets)) / max(len(buckets), 1)
        for buckets in buckets_by_doc
    ]
    assert column(apply_quality_rules(docs, model), "log_ratio") == pytest.approx(
        expected_scores
    )


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs = documents(spark, [None, generate_text(random.Random(0), 50)])
    empty_df = documents(spark, [])
    scored_df = apply_quality_rules(docs, LikelihoodRatio.fit(docs, lit(False)))
    assert column(scored_df, "kept") == [False, True]
    assert apply_quality_rules(
        empty_df, LikelihoodRatio.fit(empty_df, lit(True))
    ).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_report_keeps_high_quality_and_drops_low_quality_documents(
    spark, data_root, scale
):
    folder = data_root / scale
    report = queries.quality_verdicts(spark, str(folder)).toArrow()
    texts = to_sorted_tuples(sample(folder, "documents"), "doc_id", "text")
    assert to_sorted_tuples(report, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in texts
    ]
    labelled = report.join(sample(folder, "labels"), "doc_id")
    verdict_counts = Counter(
        to_sorted_tuples(labelled, "base_failed", "quality", "kept")
    )
    assert verdict_counts[False, 1, False] == 0
    assert verdict_counts[False, 0, True] <= 0.05 * verdict_counts[False, 0, False]
    assert verdict_counts[False, None, False] < 0.15 * verdict_counts[False, None, True]
