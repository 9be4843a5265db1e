"""Mixing sources to target weights, with built-in functions only.

Every source gets a budget of tokens. It is taken whole for as many epochs as fit, and the rest of
the budget is filled in the order of a hash. Prefix sums over that order find the document in which
the budget runs out. That cut is one row per source, and with it every document can tell its own
share, so texts are never sorted, and never shuffled unless the sources are too many to broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from casetally.llm.columns import (
    WORD_PATTERN,
    extract_matches,
    text_or_empty,
    with_lookup,
)
from casetally.llm.prefix_sums import with_prefix_sum
from casetally.sources.scratch import broadcast_if_small, materialize


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the cycle, repeated over the sources by code point, null last."""
    sources = docs.select("source").distinct()
    ranked = with_prefix_sum(sources, [], asc_nulls_last("source"), lit(1), "place")
    weights = lit([float(weight) for weight in cycle])
    turn = (col("place") % len(cycle)).cast("int")
    return ranked.select("source", weights[turn].alias("weight"))


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    ``share`` of all tokens is divided by weight. A target stops at ``max_epochs`` times its source,
    and the excess is divided among the others until none is above. Each step collects one row.
    """
    weight = col("weight")
    limit = col("source_size") * float(max_epochs)
    per_weight = 0.0
    while True:
        is_full = (weight > 0) & (limit <= weight * per_weight)
        total, in_full, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_full, limit)),
            F.sum(when(~is_full, weight)),
        ).first()
        raised = (
            (share * total - (in_full or 0)) / open_weight if open_weight else -math.inf
        )
        if raised <= per_weight:
            return sources.withColumn("target", least(weight * per_weight, limit))
        per_weight = raised


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, and the tokens ``taken``.

    ``size`` counts a document's tokens, by default its words; null is 0. ``weights`` has one row
    per ``source``, of which null is one; a source without a positive ``weight`` gives nothing.

    ``taken`` counts repeats, and adds up to the source's rounded target: one document of each
    source may be taken in part. Rows equal in source, id and text tie in the order; if the cut
    falls on them they share it evenly, to the nearest token. A seed always gives the same mix.
    """
    tokens = regexp_count(text_or_empty(), lit(WORD_PATTERN)) if size is None else size
    sized = docs.withColumn("size", coalesce(tokens.cast("long"), lit(0)))
    key = xxhash64(lit(seed), "doc_id", text_or_empty())
    by_source = {"source": col("source")}

    keyed = materialize(
        sized.groupBy("source", key.alias("key")).agg(F.sum("size").alias("size"))
    )
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = with_lookup(
        sizes,
        weights,
        by_source,
        lambda row: {"weight": greatest(row["weight"], lit(0.0))},
    )
    cuts = _compute_source_cutoffs(
        keyed, compute_source_targets(materialize(weighted), share, max_epochs)
    )

    def outcome(source: Column) -> dict[str, Column]:
        part = when(key < source["cut_key"], 1.0).when(
            key == source["cut_key"], source["part"]
        )
        in_last_epoch = F.round(col("size") * part.otherwise(0.0)).cast("long")
        return {
            "source_size": source["source_size"],
            "target": source["target"],
            "taken": col("size") * source["epochs"] + in_last_epoch,
        }

    return with_lookup(sized, broadcast_if_small(cuts), by_source, outcome)


def _compute_source_cutoffs(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: its whole ``epochs``, the ``cut_key`` of the last, and that ``part``."""
    by_source = {"source": col("source")}
    budgets = targets.withColumn("budget", F.round("target").cast("long")).selectExpr(
        "source",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS remainder",
    )
    summed = with_prefix_sum(keyed, ["source"], col("key"), col("size"), "before")
    at_cut = with_lookup(
        summed,
        broadcast_if_small(budgets),
        by_source,
        lambda budget: {"left": budget["remainder"] - col("before")},
    ).where((col("left") > 0) & (col("left") <= col("size")))
    return with_lookup(
        budgets,
        at_cut,
        by_source,
        lambda cut: {"cut_key": cut["key"], "part": cut["left"] / cut["size"]},
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Carry out a ``plan_mix``: one row for each time that a document is taken, with its ``epoch``.

    The one row of a source that is taken in part keeps that share of its words, from the start.
    Documents that are not taken, and those without tokens, give no row.
    """
    times = expr("(taken + size - 1) DIV size")
    taken = plan.where("taken > 0").withColumn(
        "epoch", explode(sequence(lit(0), times - 1))
    )
    part = expr("(taken - epoch * size) / size")
    words = extract_matches(col("text"), r"\G\s*+\S+")
    start = array_join(F.slice(words, 1, F.round(F.size(words) * part).cast("int")), "")
    return taken.withColumn("text", when(part < 1, start).otherwise(col("text")))
