"""Reports over the daily metrics. The input has one row per tenant and day at any data volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    grouping,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
)

from casetally.functions.dates import format_month
from casetally.functions.numbers import sums
from casetally.plans.cases import DAY_KEY
from casetally.plans.figures import USD_COLUMNS, first_pass_rate

_ROLLED_UP_COUNTS = (
    "cases_added",
    "unique_cases_added",
    "authorized_count",
    "denial_count",
)


def compute_monthly_rollup(daily_metrics: DataFrame) -> DataFrame:
    """Roll up to month, tenant and grand totals. Rates are computed from sums, not daily rates."""
    # A rollup of empty input has no grand total, so add one row of zeros with a null tenant.
    placeholder_row = daily_metrics.sparkSession.range(1, numPartitions=1).select()
    level = get(lit(["month", "tenant", "all"]), grouping("org_id") + grouping("month"))
    return (
        daily_metrics.unionByName(placeholder_row, allowMissingColumns=True)
        .fillna(0)
        .withColumn("month", format_month("report_date"))
        .rollup("org_id", "month")
        .agg(
            level.alias("level"),
            count("report_date").alias("days"),
            *sums(*_ROLLED_UP_COUNTS, *USD_COLUMNS),
        )
        .where("days > 0 OR level = 'all'")
        .select(
            "level",
            "org_id",
            "month",
            "days",
            *_ROLLED_UP_COUNTS,
            coalesce(first_pass_rate(), lit(0)).alias("first_pass_approval_rate_pct"),
            *USD_COLUMNS,
        )
    )


def compute_trailing_trends(daily_metrics: DataFrame) -> DataFrame:
    """Compute 7-day intake and its weekly change, and rank tenants by 30-day first-pass rate."""

    def rolling_sum(metric: str, window_days: int, end_offset: int = 0) -> Column:
        tenant_window = Window.partitionBy("org_id").orderBy(unix_date("report_date"))
        frame = tenant_window.rangeBetween(end_offset - window_days + 1, end_offset)
        return coalesce(F.sum(metric).over(frame), lit(0))

    cases_7d = rolling_sum("cases_added", 7)
    rate = try_divide("authorized_30d", col("authorized_30d") + col("denials_30d"))
    rank = F.rank().over(
        Window.partitionBy("report_date").orderBy(desc("first_pass_30d"))
    )
    return (
        daily_metrics.select(
            *DAY_KEY,
            cases_7d.alias("cases_7d"),
            (cases_7d - rolling_sum("cases_added", 7, end_offset=-7)).alias(
                "cases_change_7d"
            ),
            rolling_sum("authorized_count", 30).alias("authorized_30d"),
            rolling_sum("denial_count", 30).alias("denials_30d"),
        )
        .withColumn("first_pass_30d", rate)
        .withColumn("tenant_rank", when(isnotnull("first_pass_30d"), rank).cast("long"))
    )
