"""Order value reports: resolved orders, their prices, and gaps in the rate card."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
)

from casetally.functions.dates import format_month
from casetally.functions.numbers import sum_if
from casetally.functions.text import label, or_empty
from casetally.operators.spelling import match_within_two_edits
from casetally.plans.cases import current_orders, get_cohort_orders, with_outcome
from casetally.settings import DEFAULT_SETTINGS, Settings, normalize_regimen_name
from casetally.sources.logs import ChangeLogs
from casetally.sources.scratch import materialize

OUTCOMES = ("auth", "nar", "denial")


def resolved_orders(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per cohort order that has an outcome, ready for pricing."""
    return (
        with_outcome(get_cohort_orders(logs, settings), logs, settings)
        .where("outcome IS NOT NULL")
        .selectExpr(
            "org_id", "order_id", "report_date", "outcome AS row_type", "regimen_name"
        )
    )


def denials(logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return orders counted as denials, the evidence, and whether each is also valued as one."""
    return (
        with_outcome(current_orders(logs, settings), logs, settings)
        .where("is_denial")
        .selectExpr(
            "org_id",
            "order_id",
            "report_date",
            "status",
            "is_denied AS by_status",
            "denial_comments",
            "outcome = 'denial' AS valued_as_denial",
        )
    )


def compute_monthly_value(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum order value by tenant, creation month and modality, split by outcome."""
    outcome = col("outcome")
    return (
        settings.with_price(
            with_outcome(get_cohort_orders(logs, settings), logs, settings)
        )
        .groupBy("org_id", format_month("report_date").alias("month"), "modality")
        .agg(
            count("*").alias("orders"),
            *(
                sum_if(outcome == name, "price_usd").alias(f"{name}_value_usd")
                for name in OUTCOMES
            ),
            sum_if(outcome.isNull(), "price_usd").alias("unresolved_value_usd"),
            sum_if(outcome.isNotNull(), "price_usd").alias("total_scans_value_usd"),
        )
    )


def get_top_denied_regimens(
    logs: ChangeLogs, top_n: int, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each tenant's ``top_n`` regimens by denied value, then by denied order count."""
    # Aggregate before pricing so that each raw regimen name is priced once per tenant.
    regimen_counts = (
        with_outcome(current_orders(logs, settings), logs, settings)
        .where("outcome IS NOT NULL")
        .groupBy("org_id", "regimen_name")
        .agg(
            count("*").alias("resolved"),
            count_if(col("outcome") == "denial").alias("denied"),
        )
    )
    rank_window = Window.partitionBy("org_id").orderBy(
        desc("denial_value_usd"), desc("denied_orders"), "regimen"
    )
    return (
        settings.with_price(regimen_counts)
        .groupBy("org_id", label("regimen_name").alias("regimen"))
        .agg(
            F.sum("resolved").alias("resolved_orders"),
            F.sum("denied").alias("denied_orders"),
            F.sum(col("denied") * col("price_usd")).alias("denial_value_usd"),
        )
        .where("denied_orders > 0")
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            "org_id",
            col("position").cast("long"),
            "regimen",
            "resolved_orders",
            "denied_orders",
            "denial_value_usd",
        )
    )


def find_rate_card_gaps(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find regimen names that match no pricing rule, or match several so rule order matters."""
    rule_matches = [expr(rule.hit("name")) for rule in settings.rate_card]
    return (
        current_orders(logs, settings)
        .groupBy(or_empty("regimen_name").alias("regimen"))
        .agg(count("*").alias("orders"), count_distinct("org_id").alias("tenants"))
        .withColumn("name", normalize_regimen_name("regimen"))
        .withColumn("hits", array_compact(array(*rule_matches)))
        .where("size(hits) != 1")
        .selectExpr(
            "regimen",
            "size(hits) AS matched_rules",
            "array_join(hits.modality, ',') AS modalities",
            "orders",
            "tenants",
            "coalesce(get(hits.price_usd, 0), 0) AS price_usd",
            "coalesce(array_max(hits.price_usd), 0) AS highest_price_usd",
        )
    )


def get_regimen_labels(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return distinct non-empty ``regimen`` labels across tenants, with order count and price."""
    labels = (
        current_orders(logs, settings)
        .groupBy(label("regimen_name").alias("regimen"))
        .agg(count("*").alias("orders"))
    )
    return settings.with_price(labels.where("regimen != ''"), "regimen")


def suggest_spelling_corrections(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest the closest priced label for each unpriced label that looks like a typo.

    Ties in edit distance go to the label with the most orders.
    """
    labels = materialize(get_regimen_labels(logs, settings))
    matches = match_within_two_edits(
        labels.where("price_usd <= 0"),
        labels.where("price_usd > 0"),
        "regimen",
        prefer="orders",
    )
    return matches.selectExpr(
        "regimen",
        "orders",
        "nearest.regimen AS suggestion",
        "distance",
        "nearest.price_usd AS suggested_price_usd",
    )
