"""Apply per-tenant settings to orders and validate those settings."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    datediff,
    explode,
    isnull,
    lit,
    lower,
    transform,
    when,
)

from casetally.functions.dates import (
    is_iana_zone,
    is_weekend,
    local_date,
    month_label,
    prior_weekday,
)
from casetally.functions.text import trim_whitespace
from casetally.plans.cases import (
    current_orders,
    get_cohort_orders,
    with_status,
    with_status_flags,
)
from casetally.settings import DASHBOARD_LISTS, DEFAULT_SETTINGS, STATUS_LISTS, Settings
from casetally.sources.logs import ChangeLogs
from casetally.tenant_settings import TenantSettings


def compute_local_order_dates(logs: ChangeLogs, tenants: TenantSettings) -> DataFrame:
    """Compute each order's tenant-local date, monthly tab and day offset from the default zone."""
    default_date = local_date("created_at", tenants.defaults.time_zone)
    tab_name = month_label("report_date", tenants.column("tab_suffix"))
    return tenants.apply(get_cohort_orders(logs, tenants), month_label=tab_name).select(
        "org_id",
        "order_id",
        col("report_date").alias("local_date"),
        datediff("report_date", default_date).alias("shift_days"),
        is_weekend("report_date").alias("is_weekend"),
        prior_weekday("report_date").alias("prior_weekday"),
        "month_label",
    )


def compute_tenant_prices(logs: ChangeLogs, tenants: TenantSettings) -> DataFrame:
    """Price each order with its tenant's rate card and compute the difference from the default."""
    return tenants.with_price(current_orders(logs)).selectExpr(
        "org_id",
        "order_id",
        "rule_no",
        "price_usd",
        "price_usd - default_price_usd AS difference_usd",
    )


def find_unmapped_statuses(
    logs: ChangeLogs, settings_table: DataFrame, defaults: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find current statuses that none of the tenant's status lists maps to a dashboard column."""
    # No dates are involved, so null the time zone to include tenants whose zone is invalid.
    settings_without_zone = settings_table.withColumn(
        "time_zone", lit(None).cast("string")
    )
    tenants = TenantSettings(settings_without_zone, defaults=defaults)
    status_counts = (
        with_status(current_orders(logs), logs)
        .groupBy("org_id", "status")
        .agg(count("*").alias("orders"))
    )
    tenant_totals = status_counts.groupBy("org_id").agg(
        F.sum("orders").alias("all_orders")
    )
    return (
        with_status_flags(status_counts, tenants)
        .where("NOT (is_authorized OR is_nar OR is_pending OR is_denied)")
        .join(tenant_totals, "org_id")
        .selectExpr("org_id", "status", "orders", "orders / all_orders AS share")
    )


def find_settings_problems(logs: ChangeLogs, settings_table: DataFrame) -> DataFrame:
    """Validate the hand-edited settings, returning one row per tenant, ``problem`` and ``detail``.

    * ``no_settings``, ``no_orders``: the tenant is missing from the settings or the order log.
    * ``bad_time_zone``: the time zone is not a valid IANA name.
    * ``padded_entry``: an entry has leading or trailing whitespace, so it never matches a label.
    * ``overlapping_status``: a status is in several status lists, so orders count more than once.
    """

    def get_entries(name: str) -> Column:
        return coalesce(array_compact(name), array())

    def report_if(condition: Column, detail: Column) -> Column:
        return when(condition, array(detail))

    time_zone = col("time_zone")
    no_detail = lit("")
    status_lists = [
        transform(get_entries(name), lambda entry: lower(entry))
        for name in STATUS_LISTS
    ]
    all_entries = concat(*map(get_entries, DASHBOARD_LISTS))
    checks = {
        "no_settings": report_if(isnull("has_settings"), no_detail),
        "no_orders": report_if(isnull("has_orders"), no_detail),
        "bad_time_zone": report_if(
            time_zone.isNotNull() & ~is_iana_zone(time_zone), time_zone
        ),
        "padded_entry": F.filter(
            all_entries, lambda entry: entry != trim_whitespace(entry)
        ),
        "overlapping_status": concat(
            *(
                array_intersect(left, right)
                for left, right in combinations(status_lists, 2)
            )
        ),
    }
    tenants_with_orders = logs.for_tenants().orders.select(
        "org_id", lit(True).alias("has_orders")
    )
    return (
        settings_table.withColumn("has_settings", lit(True))
        .join(tenants_with_orders.distinct(), "org_id", "full")
        .withColumns(checks)
        .unpivot("org_id", list(checks), "problem", "details")
        .select("org_id", "problem", explode(array_distinct("details")).alias("detail"))
    )
