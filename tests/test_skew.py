from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from casetally.operators import timeline
from casetally.operators.skew import fan_out, find_hot_keys, join_parent
from casetally.operators.timeline import Timeline
from casetally.session import default_conf
from tests.support import assert_same_rows, make_df, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("eager_splitting")


@pytest.fixture(scope="module")
def events():
    """Generate events with two hot keys (one null), many cold keys, and tied and null times."""
    rng = Random(5)
    keys = ["hot"] * 400 + [None] * 300 + [f"k{n % 120}" for n in range(300)]
    times = [None, 1, 1, 1, 2, 3]
    return [
        (key, rng.choice(times), n, rng.randrange(1000)) for n, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, events):
    return make_df(spark, "key string, at int, n int, amount int", events)


def measure_largest_task_share(spark, df) -> float:
    with default_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows_per_task = Counter(
            to_sorted_tuples(df.withColumn("task", spark_partition_id()), "task")
        )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_only_keys_exceeding_partition_size_are_hot(rows):
    hot_keys = find_hot_keys(rows, ["key"])
    assert to_sorted_tuples(
        rows.where(hot_keys.matches()).select("key").distinct()
    ) == [(None,), ("hot",)]
    assert not find_hot_keys(rows, ["n"])


def test_split_timeline_matches_sequential_reference(rows, events):
    split_timeline = Timeline.of(rows, ["key"], ["at", "n"]).where(col("amount") > 100)
    result_df = split_timeline.add(
        before=timeline.previous("n"),
        after=timeline.following("n"),
        so_far=timeline.running_sum("amount"),
        whole=timeline.total("amount"),
        least=timeline.partition_min("amount"),
        later=timeline.following_min("amount"),
        peak=timeline.running_max("amount"),
    ).rows.selectExpr(
        "n", "before.n b", "after.n a", "so_far", "whole", "least", "later", "peak"
    )

    expected_rows = []
    filtered_events = [
        (str(key), at or 0, n, amount) for key, at, n, amount in events if amount > 100
    ]
    for _, group in groupby(sorted(filtered_events), key=lambda event: event[0]):
        _, _, event_ids, amounts = zip(*group, strict=True)
        padded_ids = [None, *event_ids, None]
        for pos, n in enumerate(event_ids, start=1):
            sums = (sum(amounts[:pos]), sum(amounts))
            minima = (min(amounts), min(amounts[pos:], default=None))
            running_max = max(amounts[:pos])
            expected_rows.append(
                (
                    n,
                    padded_ids[pos - 1],
                    padded_ids[pos + 1],
                    *sums,
                    *minima,
                    running_max,
                )
            )
    assert split_timeline.is_split
    assert to_sorted_tuples(result_df) == sorted(expected_rows)


def test_single_key_with_tied_times_is_distributed_across_tasks(spark):
    df = spark.range(4000).selectExpr("'hot' AS key", "0 AS at", "id")
    numbered_df = (
        Timeline.of(df, ["key"], ["at", "id"]).add(place=timeline.row_number()).rows
    )
    assert measure_largest_task_share(spark, numbered_df) < 0.4


def test_timeline_deduplicates_when_most_rows_are_duplicates(spark):
    df = make_df(
        spark,
        "key string, at int",
        [("a", None)] * 500 + [("a", 1), ("b", 1), ("b", 1)],
    )
    numbered_timeline = Timeline.of_repeating(df, ["key"], ["at"]).add(
        place=timeline.row_number()
    )
    assert to_sorted_tuples(numbered_timeline.rows) == [
        ("a", None, 1),
        ("a", 1, 2),
        ("b", 1, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_parent_join_matches_unsalted_join(spark, rows, how):
    parents_df = make_df(
        spark, "key string, name string", [("hot", "x"), ("k1", "y"), ("none", "z")]
    )
    joined_df = join_parent(rows, parents_df, find_hot_keys(rows, ["key"]), how)
    assert_same_rows(joined_df, rows.join(parents_df, "key", how))
    assert measure_largest_task_share(spark, joined_df) < 0.4


@pytest.mark.parametrize("survivors", ["true", "n = 7", "false"])
def test_salted_fan_out_adds_no_extra_rows_when_children_are_filtered(
    spark, rows, survivors
):
    parents_df = make_df(spark, "key string", [("hot",), ("k1",), ("childless",)])
    children_df = rows.where(survivors)
    joined_df = fan_out(parents_df, children_df, find_hot_keys(rows, ["key"]), "n")
    assert_same_rows(
        joined_df.drop("is_primary"), parents_df.join(children_df, "key", "left")
    )
    assert_same_rows(joined_df.where("is_primary").select("key"), parents_df)
