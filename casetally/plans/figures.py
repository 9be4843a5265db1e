"""Dashboard metrics per tenant and day, computed in one plan for any number of tenants and days.

A day's cohort is the orders created on that day. Metrics use their current outcomes, so past days
keep changing. The plan reads each log once::

    orders -> days in scope -> outcome, price -> cases -> per key and day -> per day

Date filters apply to the current orders, never to the raw log: a version that updates or deletes an
order may not carry the creation time of the versions it supersedes. See ``plans.scope`` for how the
logs can still be pruned first when only a few days are needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from casetally.functions.dates import dates_between, is_weekend, month_label
from casetally.functions.numbers import percentage, sums
from casetally.functions.text import to_comma_separated
from casetally.plans.cases import DAY_KEY, build_cases, get_cohort_orders, with_outcome
from casetally.plans.repeats import CASE_DAY_KEY, is_unique, last_seen_date
from casetally.plans.scope import prune_logs_to_days, prune_logs_to_range
from casetally.settings import DEFAULT_SETTINGS, Rules
from casetally.sources.logs import ChangeLogs
from casetally.sources.scratch import broadcast_if_small
from casetally.sources.summary_table import SUMMARY_COLUMNS

# Maps each dashboard outcome count to the case flag it counts.
OUTCOME_COUNT_FLAGS = {
    "authorized_count": "is_authorized",
    "nar_count": "is_nar",
    "auth_pending_count": "is_pending",
    "denial_count": "is_denial",
}
COUNT_COLUMNS = ("cases_added", "unique_cases_added", *OUTCOME_COUNT_FLAGS)
USD_COLUMNS = ("denial_value_usd", "total_scans_value_usd")
PERCENTAGE_COLUMNS = ("allotted_cases_pct", "first_pass_approval_rate_pct")


def build_date_spine(
    tenants: DataFrame,
    start_date: Column,
    end_date: Column,
    rules: Rules = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per tenant and date in an inclusive range, which may depend on tenant settings."""
    tenant_dates = rules.apply(tenants, dates=dates_between(start_date, end_date))
    return tenant_dates.select("org_id", explode("dates").alias("report_date"))


def with_empty_days(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Add a row of zeros for each of ``days``, so that daily aggregates include every one of them."""
    return counts.unionByName(days, allowMissingColumns=True).fillna(0)


def lookback(rules: Rules) -> Column:
    """Return the number of preceding days to search for an earlier occurrence of a case."""
    return greatest(rules.column("lookback_days"), lit(0))


def filter_to_range_with_lookback(
    orders: DataFrame,
    start_date: Column,
    end_date: Column,
    rules: Rules = DEFAULT_SETTINGS,
) -> DataFrame:
    """Keep orders in the date range, flagged ``reported``, and those in its lookback window."""
    day = col("report_date")
    is_in_scope = (day <= end_date) & (datediff(start_date, day) <= lookback(rules))
    flagged_orders = rules.apply(orders, needed=is_in_scope, reported=day >= start_date)
    return flagged_orders.where("needed").drop("needed")


def with_lookback_days(days: DataFrame, rules: Rules = DEFAULT_SETTINGS) -> DataFrame:
    """Build a lookup table of the distinct ``days``, flagged ``reported``, and their lookback days."""
    day = col("report_date")
    previous_report_date = lag(day).over(Window.partitionBy("org_id").orderBy(day))
    start_date = greatest(
        date_sub(day, lookback(rules)), date_add(previous_report_date, 1)
    )
    return broadcast_if_small(
        rules.apply(days, start=start_date)
        .selectExpr(
            "org_id",
            "report_date AS wanted",
            "explode(sequence(start, report_date)) AS d",
        )
        .selectExpr("org_id", "d AS report_date", "d = wanted AS reported")
    )


def compute_case_metrics(
    orders: DataFrame, logs: ChangeLogs, rules: Rules = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the orders' cases and return each case's contribution to the daily metrics."""
    # Pattern matching is the most expensive per-row step, so skip it where no price is needed.
    regimen = expr("IF(reported AND outcome IS NOT NULL, regimen_name, NULL)")
    priced_orders = rules.with_price(with_outcome(orders, logs, rules), regimen)
    return build_cases(priced_orders, logs).selectExpr(
        "order_id",
        "demographics_id",
        *CASE_DAY_KEY,
        "reported",
        "allotted",
        "IF(reported AND NOT allotted, mrn, NULL) AS open_mrn",
        *OUTCOME_COUNT_FLAGS.values(),
        "IF(is_primary AND outcome = 'denial', price_usd, 0) AS denial_value_usd",
        "IF(is_primary, price_usd, 0) AS total_scans_value_usd",
    )


def first_pass_rate() -> Column:
    """Return authorized cases as a percentage of authorized cases plus denials."""
    return percentage("authorized_count", col("authorized_count") + col("denial_count"))


def aggregate_daily_metrics(
    cases: DataFrame,
    rules: Rules = DEFAULT_SETTINGS,
    date_spine: DataFrame | None = None,
) -> DataFrame:
    """Aggregate counts, percentages, USD totals and the MRN list for each reported day.

    Cases that are not ``reported`` serve only as history for the uniqueness check. A day without
    cases gets a row if it is in ``date_spine``.
    """
    key_metrics = (
        cases.groupBy(*CASE_DAY_KEY, "reported", "open_mrn")
        .agg(
            count("*").alias("cases_added"),
            count_if("allotted").alias("allotted_cases"),
            *(count_if(flag).alias(name) for name, flag in OUTCOME_COUNT_FLAGS.items()),
            *sums(*USD_COLUMNS),
        )
        .withColumn("last_seen_date", last_seen_date())
        .where("reported")
    )
    unique_cases = when(is_unique(rules.column("lookback_days")), col("cases_added"))
    metrics = rules.apply(key_metrics, unique_cases_added=unique_cases.otherwise(0))
    if date_spine is not None:
        metrics = with_empty_days(metrics, date_spine.select(DAY_KEY))
    return (
        metrics.groupBy(DAY_KEY)
        .agg(
            *sums(*COUNT_COLUMNS, "allotted_cases", *USD_COLUMNS),
            to_comma_separated(collect_set("open_mrn")).alias("non_allotted_mrns"),
        )
        .withColumns(
            {
                "allotted_cases_pct": percentage("allotted_cases", "cases_added"),
                "first_pass_approval_rate_pct": first_pass_rate(),
            }
        )
    )


def _filter_tenants_publishing_empty_days(df: DataFrame, rules: Rules) -> DataFrame:
    return rules.apply(df, required=rules.column("require_cases")).where("NOT required")


def compute_metrics_for_range(
    logs: ChangeLogs,
    start_date: Column,
    end_date: Column,
    rules: Rules = DEFAULT_SETTINGS,
    every_day: bool = False,
    narrow: bool = False,
    cases: DataFrame | None = None,
) -> DataFrame:
    """Compute daily metrics for an inclusive date range, including weekends.

    Days without cases are included for tenants that publish them, or for all with ``every_day``.
    ``narrow`` prunes the logs first. It gives the same results and is faster when the range is a
    small part of the history. Pass ``cases`` to reuse the output of ``compute_case_metrics`` for
    all dated orders.
    """
    tenants = rules.tenants(logs.orders)
    if not every_day:
        tenants = _filter_tenants_publishing_empty_days(tenants, rules)
    if cases is None:
        if narrow:
            logs = prune_logs_to_range(
                logs, *rules.widest(date_sub(start_date, lookback(rules)), end_date)
            )
        orders = filter_to_range_with_lookback(
            get_cohort_orders(logs, rules), start_date, end_date, rules
        )
        cases = compute_case_metrics(orders, logs, rules)
    else:
        cases = filter_to_range_with_lookback(cases, start_date, end_date, rules)
    return aggregate_daily_metrics(
        cases, rules, build_date_spine(tenants, start_date, end_date, rules)
    )


def compute_metrics_for_days(
    logs: ChangeLogs, days: DataFrame, rules: Rules = DEFAULT_SETTINGS
) -> DataFrame:
    """Like ``compute_metrics_for_range``, for a table of distinct ``(org_id, report_date)`` pairs."""
    scope = with_lookback_days(days, rules)
    logs = prune_logs_to_days(logs, scope, rules)
    cases = compute_case_metrics(
        get_cohort_orders(logs, rules).join(scope, DAY_KEY), logs, rules
    )
    return aggregate_daily_metrics(
        cases,
        rules,
        _filter_tenants_publishing_empty_days(scope.where("reported"), rules),
    )


def publish_decision(cases: Column, rules: Rules = DEFAULT_SETTINGS) -> Column:
    """Return ``publish``, or the reason the day is skipped: ``weekend`` or ``empty``."""
    return (
        when(rules.column("skip_weekends") & is_weekend("report_date"), "weekend")
        .when(rules.column("require_cases") & (cases == 0), "empty")
        .otherwise("publish")
    )


def build_dashboard_rows(
    metrics: DataFrame, updated_at: Column, rules: Rules = DEFAULT_SETTINGS
) -> DataFrame:
    """Build summary table rows from the metrics of publishable days. 0/0 is stored as 0%."""
    rows = rules.apply(
        metrics,
        decision=publish_decision(col("cases_added"), rules),
        last_updated=updated_at,
        month_label=month_label("report_date", rules.column("tab_suffix")),
    )
    return (
        rows.where("decision = 'publish'")
        .fillna(0, PERCENTAGE_COLUMNS)
        .select(*SUMMARY_COLUMNS)
    )


def build_weekday_rows(
    logs: ChangeLogs,
    start_date: Column,
    end_date: Column,
    updated_at: Column,
    rules: Rules = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build rows for a backfill or rolling sync, excluding weekends regardless of ``skip_weekends``."""
    metrics = compute_metrics_for_range(logs, start_date, end_date, rules).where(
        ~is_weekend("report_date")
    )
    return build_dashboard_rows(metrics, updated_at, rules)
