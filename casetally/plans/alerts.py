"""Compute daily alert notices for multiple triggers and all tenants in one pass over the logs.

Each trigger must use only the rows ingested by its fire time, so every version is tagged with the
trigger times at which it was current. Few versions match any. An order's rows are joined once,
after which each trigger is evaluated without another shuffle.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from casetally.functions.numbers import sums
from casetally.functions.text import label, or_empty
from casetally.operators.versions import is_delete, with_superseded_at
from casetally.plans.cases import CHILD_KEY, ORDER
from casetally.plans.workload import (
    is_upcoming,
    is_covered,
    is_open,
    has_initial_status,
)
from casetally.settings import DEFAULT_SETTINGS, Rules
from casetally.sources.logs import ChangeLogs


class AlertTrigger(NamedTuple):
    """An alert type (``open``, ``uncovered`` or ``unworked``) and the time it fires."""

    alert: str
    at: datetime


def notices(
    logs: ChangeLogs, triggers: Sequence[AlertTrigger], rules: Rules = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate flagged orders per tenant and trigger: count, unassigned count and USD value."""
    trigger_structs = array(*(struct(*map(lit, trigger)) for trigger in triggers))
    all_triggers = trigger_structs.cast(
        "array<struct<alert: string, fired_at: timestamp>>"
    )
    orders = _get_orders_as_of(logs, array_distinct(all_triggers["fired_at"]))
    matching_triggers = F.filter(
        all_triggers, lambda trigger: array_contains("seen", trigger["fired_at"])
    )
    alert = col("alert")
    fired_at = col("fired_at")
    has_comment = array_contains("commented", fired_at).eqNullSafe(True)
    is_flagged = (
        when(alert == "open", is_open(fired_at, rules))
        .when(alert == "uncovered", is_upcoming(fired_at, rules) & ~is_covered(rules))
        .when(alert == "unworked", has_initial_status(fired_at, rules) & ~has_comment)
    )
    is_unassigned = rules.lists("unassigned_labels", label("assigned_to_name"))
    orders_by_trigger = (
        rules.apply(rules.with_price(orders), unassigned=is_unassigned.cast("int"))
        .select("*", inline(matching_triggers))
        .withColumn("status", or_empty(try_element_at("statuses", fired_at)))
    )
    flagged_orders = (
        rules.apply(orders_by_trigger, is_flagged=is_flagged)
        .where("is_flagged")
        .selectExpr(
            "org_id",
            "alert",
            "fired_at",
            "1 orders",
            "unassigned",
            "price_usd value_usd",
        )
    )
    tenant_triggers = rules.tenants(logs.orders).select("org_id", inline(all_triggers))
    return (
        flagged_orders.unionByName(tenant_triggers, allowMissingColumns=True)
        .fillna(0)
        .groupBy("org_id", "alert", "fired_at")
        .agg(*sums("orders", "unassigned", "value_usd"))
    )


def _get_orders_as_of(logs: ChangeLogs, timestamps: Column) -> DataFrame:
    """Return the order versions that were current at any of the given timestamps.

    ``statuses`` maps timestamps to the order's status, and ``commented`` lists those at which it
    had a comment. A record has at most one current version per timestamp, so the number of
    timestamps bounds the size of both collections.
    """

    def get_versions_as_of(
        change_log: DataFrame, key_cols: list[str], *payload_cols: str
    ) -> DataFrame:
        def is_current(as_of: Column) -> Column:
            is_superseded = (col("superseded_at") <= as_of).eqNullSafe(True)
            return (col("ingested_at") <= as_of) & ~is_superseded

        versions = with_superseded_at(change_log, key_cols, *payload_cols).where(
            ~is_delete()
        )
        return versions.withColumn("seen", F.filter(timestamps, is_current)).where(
            size("seen") > 0
        )

    status_entries = transform(
        "seen", lambda as_of: struct(as_of, label("master_auth_status"))
    )
    statuses = (
        get_versions_as_of(logs.statuses, ORDER, "master_auth_status")
        .groupBy(ORDER)
        .agg(map_from_entries(flatten(collect_list(status_entries))).alias("statuses"))
    )
    comments = (
        get_versions_as_of(logs.comments, CHILD_KEY, "order_id")
        .groupBy(ORDER)
        .agg(array_distinct(flatten(collect_set("seen"))).alias("commented"))
    )
    detail_cols = ("created_at", "regimen_name", "date_of_service", "assigned_to_name")
    return (
        get_versions_as_of(logs.orders, ORDER, *detail_cols)
        .join(statuses.hint("merge"), ORDER, "left")
        .join(comments.hint("merge"), ORDER, "left")
    )
