"""Compute absorption probabilities for many Markov chains at once using state elimination.

A state is eliminated by redirecting its incoming transitions to its successors. Non-adjacent states
can be eliminated together in a single join. Low-degree states are eliminated first to limit
fill-in. The method is direct and subtraction-free, so nearly closed cycles cause no loss of
accuracy (Grassmann, Taksar and Heyman, 1985).

The number of passes is roughly the size of the largest set of mutually connected states, plus the
logarithm of the number of remaining states. Each pass is materialized to shared storage.
"""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    floor,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from casetally.functions.numbers import sum_if, sums
from casetally.sources.scratch import materialize

_STATE_KEY = ["chain", "state"]


def compute_absorption_probabilities(
    edges: DataFrame, outcomes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the probability of each outcome for every non-final state with outgoing transitions.

    ``edges`` has one row per ``chain``, ``state`` and ``target``, with a positive ``weight``.
    ``outcomes`` maps each output column to its absorbing states. A walk that reaches a null target
    or an unlisted state with no outgoing transitions, or never terminates, counts towards no outcome.
    """
    absorbing_states = [state for states in outcomes.values() for state in states]
    steps = materialize(_build_transitions(materialize(edges), absorbing_states))
    for iteration in count():
        if steps.where("target IS NOT NULL").isEmpty():
            break
        steps = materialize(_eliminate_some(steps, iteration))
    probability_cols = (
        (sum_if(col("final").isin(*states), "weight") / F.sum("weight")).alias(name)
        for name, states in outcomes.items()
    )
    return steps.groupBy("chain", col("state.name").alias("state")).agg(
        *probability_cols
    )


def _build_transitions(edges: DataFrame, absorbing_states: Sequence[str]) -> DataFrame:
    """Build transitions to either a non-terminal ``target`` or a terminal state named in ``final``.

    Each state is a struct of its degree's order of magnitude and its name. ``standing`` is true
    until the state is eliminated; it then has no incoming transitions but keeps its outgoing ones.
    """
    edges = edges.where(~col("state").isin(*absorbing_states))
    state_struct = struct(floor(log(4.0, F.count("*"))).alias("level"), col("name"))
    states = (
        edges.selectExpr(
            "chain", "stack(2, state, true, target, false) AS (name, is_left)"
        )
        .groupBy("chain", "name")
        .agg(when(bool_or("is_left"), state_struct).alias("described"))
        .where("described IS NOT NULL")
    )
    return (
        edges.toDF("chain", "left", "reached", "weight")
        .join(states.toDF("chain", "left", "state"), ["chain", "left"])
        .join(states.toDF("chain", "reached", "target"), ["chain", "reached"], "left")
        .selectExpr(
            *_STATE_KEY,
            "true AS standing",
            "target",
            "IF(target IS NULL, reached, NULL) AS final",
            "DOUBLE(weight) AS weight",
        )
    )


def _eliminate_some(steps: DataFrame, seed: int) -> DataFrame:
    """Eliminate an independent set: the remaining states that sort before all remaining neighbours."""

    def build_sort_key(state_col: str) -> Column:
        return struct(
            f"{state_col}.level",
            F.hash(state_col, lit(seed)).alias("lot"),
            f"{state_col}.name",
        )

    later_state = when(
        build_sort_key("state") > build_sort_key("target"), col("state")
    ).otherwise(col("target"))
    deferred_states = steps.where("standing AND target != state").select(
        "chain", later_state.alias("state")
    )
    flagged_steps = steps.join(
        deferred_states.distinct().withColumn("waits", lit(True)), _STATE_KEY, "left"
    )

    # A self-loop does not affect absorption probabilities unless it is the state's only transition.
    is_self_loop = col("target").eqNullSafe(col("state"))
    exit_weight = sum_if(~is_self_loop, "weight").over(Window.partitionBy(_STATE_KEY))
    exit_transitions = (
        flagged_steps.where("standing AND waits IS NULL")
        .withColumn("leaving", exit_weight)
        .where(~is_self_loop | (col("leaving") == 0))
        .select(
            "chain",
            col("state").alias("target"),
            when(~is_self_loop, col("target")).alias("next"),
            col("final").alias("next_final"),
            coalesce(try_divide("weight", "leaving"), lit(1.0)).alias("share"),
        )
    )
    return (
        flagged_steps.join(exit_transitions, ["chain", "target"], "left")
        .selectExpr(
            *_STATE_KEY,
            "waits IS NOT NULL AS standing",
            "IF(share IS NULL, target, next) AS target",
            "coalesce(final, next_final) AS final",
            "weight * coalesce(share, 1) AS weight",
        )
        .groupBy(*_STATE_KEY, "standing", "target", "final")
        .agg(*sums("weight"))
    )
