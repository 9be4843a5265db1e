import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from casetally.llm import queries
from casetally.llm.mixing import (
    assign_cyclic_weights,
    apply_mix_plan,
    plan_mix,
    compute_source_targets,
)
from casetally.llm.prefix_sums import with_prefix_sum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    sample,
    with_clashing_columns,
)
from tests.support import make_df, to_sorted_tuples

SCHEMA = "doc_id bigint, source string, text string"


def words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_redistributed_targets(rows: list[tuple]) -> dict[str | None, float]:
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped: dict[str | None, float] = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if uncapped[name] * scale > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(plan, rows: list[tuple]) -> None:
    targets = compute_redistributed_targets(rows)
    sampled_by_source = Counter()
    for source, size, target, n_sampled in to_sorted_tuples(
        plan, "source", "size", "target", "taken"
    ):
        assert target == pytest.approx(targets[source])
        assert 0 <= n_sampled <= 3 * size
        sampled_by_source[source] += n_sampled
    assert sampled_by_source == pytest.approx(targets, abs=0.5)


def test_prefix_sums_span_range_partitions(spark, many_partitions):
    rows = [
        (group, n, n % 7)
        for group in (None, "hot")
        for n in range(2000 if group else 30)
    ]
    df = make_df(spark, "part string, place int, value int", rows)
    result = with_prefix_sum(df, ["part"], col("place"), col("value"), "before")
    expected_sums = [0, *accumulate(n % 7 for n in range(2000))]
    assert to_sorted_tuples(result) == [(*row, expected_sums[row[1]]) for row in rows]


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 90, 2.0),
        ("c", 900, 1.0),
        ("d", 0, 5.0),
        ("e", 200, 0.0),
    ]
    sources = make_df(spark, "source string, source_size bigint, weight double", rows)
    targets = dict(
        to_sorted_tuples(
            compute_source_targets(sources, share=1.0, max_epochs=3), "source", "target"
        )
    )
    assert targets == {"a": 30, "b": 270, "c": 900, "d": 0, "e": 0}
    targets = dict(
        to_sorted_tuples(
            compute_source_targets(sources, share=9.0, max_epochs=2), "source", "target"
        )
    )
    assert targets == {"a": 20, "b": 180, "c": 1800, "d": 0, "e": 0}


def test_mix_meets_exact_budgets_regardless_of_partitioning(spark, many_partitions):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "～", "😀", None], [30, 9, 1, 9, 9, 9], k=600
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        *(generate_text(rng, rng.randint(1, 900)) for _ in sources),
    ]
    rows = [(n, *pair) for n, pair in enumerate(zip(sources, texts, strict=False))]
    rows += [(None, "hot", "no id"), (7, "hot", "same id"), (8, "wordless", None)]
    column_names = ("match", "key", "range", "before", "size", "taken", "epoch")
    docs = with_clashing_columns(make_df(spark, SCHEMA, rows), *column_names)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights)
    plan_table = plan.drop("text").toArrow()
    assert len(plan_table) == len(rows)
    assert set(to_sorted_tuples(plan_table, *column_names[:4])) == {("mine",) * 4}
    assert_meets_targets(plan_table, rows)
    assert to_sorted_tuples(
        plan_mix(docs.repartition(3), weights).drop("text")
    ) == to_sorted_tuples(plan_table)

    actual_word_counts = Counter()
    planned_word_counts = Counter()
    for doc_id, text in to_sorted_tuples(apply_mix_plan(plan), "doc_id", "text"):
        assert any(
            input_id == doc_id and input_text and input_text.startswith(text)
            for input_id, _, input_text in rows
        )
        actual_word_counts[doc_id] += words(text)
    for doc_id, n_sampled in to_sorted_tuples(plan_table, "doc_id", "taken"):
        planned_word_counts[doc_id] += n_sampled
    assert actual_word_counts == planned_word_counts


def test_duplicate_rows_split_budget_evenly_with_custom_size(spark):
    docs = make_df(spark, SCHEMA, [(1, "a", "same")] * 4 + [(2, "unlisted", "other")])
    weights = make_df(spark, "source string, weight int", [("a", 1)])
    plan = plan_mix(docs, weights, share=1.2, size=lit(10))
    assert to_sorted_tuples(plan, "doc_id", "taken") == [(1, 15)] * 4 + [(2, 0)]


def test_empty_table(spark):
    docs = make_df(spark, SCHEMA, [])
    assert apply_mix_plan(
        plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    ).isEmpty()


def test_report_meets_source_targets(spark, data_root):
    rows = to_sorted_tuples(
        sample(data_root / "sf0.001", "documents"), "doc_id", "source", "text"
    )
    report = queries.source_mix(spark, str(data_root / "sf0.001")).toArrow()
    assert to_sorted_tuples(report, "doc_id", "size") == [
        (doc_id, words(text)) for doc_id, _, text in rows
    ]
    assert_meets_targets(report, rows)
