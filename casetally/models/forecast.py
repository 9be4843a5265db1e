"""Forecast daily intake as the product of a recent level, weekday seasonality and growth.

Most tenants have too few orders to estimate their own seasonality or growth, so both are shrunk
towards the pooled estimate across tenants, more strongly for smaller tenants. The model is fitted
with aggregations, and after the first step operates on seven rows per tenant.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    weekday,
    when,
)

from casetally.functions.dates import dates_between
from casetally.functions.numbers import sum_if
from casetally.plans.intake import compute_daily_intake
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs

BASELINE_DAYS = 28
HALF_LIFE_DAYS = 14

# Order count at which a tenant's own estimate has the same weight as the pooled estimate.
PATTERN_PRIOR_ORDERS = 30
GROWTH_PRIOR_ORDERS = 1000

# Growth between consecutive baseline periods is clamped to this factor in either direction.
MAX_GROWTH = 1.25

# Daily orders are capped at BURST_FACTOR times the tenant's moving average, plus BURST_SLACK.
BURST_FACTOR, BURST_SLACK = 2.0, 4


def _smoothed_ratio(observed: Column, expected: Column, prior_orders: int) -> Column:
    """Return a tenant's ``observed / expected``, shrunk towards the pooled ratio across tenants."""
    weekday_window = Window.partitionBy("weekday")
    pooled = try_divide(
        F.sum(observed).over(weekday_window), F.sum(expected).over(weekday_window)
    )
    return (observed + coalesce(pooled, lit(1)) * prior_orders) / (
        expected + prior_orders
    )


def _aggregate_by_weekday(daily_intake: DataFrame, end_date: date) -> DataFrame:
    """Aggregate intake by tenant and weekday, ignoring days before a tenant's first order."""
    date_window = Window.partitionBy("org_id").orderBy("report_date")
    age = col("age")
    is_active = col("active")
    capped_orders = col("calm")
    rolling_window = date_window.rowsBetween(-BASELINE_DAYS // 2, BASELINE_DAYS // 2)
    moving_avg = avg(when(is_active, col("orders"))).over(rolling_window)
    weight = when(is_active, F.pow(0.5, age / HALF_LIFE_DAYS)).otherwise(0)
    in_previous_period = age.between(BASELINE_DAYS, 2 * BASELINE_DAYS - 1)
    return (
        daily_intake.withColumn("age", datediff(lit(end_date), "report_date"))
        .withColumn("active", F.sum("orders").over(date_window) > 0)
        .withColumn("calm", least("orders", moving_avg * BURST_FACTOR + BURST_SLACK))
        .groupBy("org_id", weekday("report_date").alias("weekday"))
        .agg(
            count_if(is_active).alias("days"),
            F.sum(capped_orders).alias("orders"),
            F.sum(weight).alias("weight"),
            F.sum(weight * capped_orders).alias("weighted_orders"),
            F.sum(weight * age).alias("weighted_age"),
            sum_if(age < BASELINE_DAYS, "orders").alias("baseline"),
            sum_if(age < BASELINE_DAYS, capped_orders).alias("recent"),
            sum_if(in_previous_period, capped_orders).alias("earlier"),
        )
    )


def intake_forecast(
    logs: ChangeLogs,
    start_date: date,
    end_date: date,
    horizon: int = 14,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit on ``start_date`` through ``end_date`` and forecast the next ``horizon`` days.

    ``baseline_orders``, the mean of the last four weeks, is a naive forecast for comparison.
    """
    if (end_date - start_date).days < 6:
        raise ValueError("a forecast needs at least a week to learn from")

    def sum_by_tenant(column: Column | str) -> Column:
        return F.sum(column).over(Window.partitionBy("org_id"))

    def sum_if_enough_history(column: str) -> Column:
        return when(
            sum_by_tenant("days") >= 2 * BASELINE_DAYS, sum_by_tenant(column)
        ).otherwise(0)

    growth = _smoothed_ratio(col("recent"), col("earlier"), GROWTH_PRIOR_ORDERS)
    fitted = (
        _aggregate_by_weekday(
            compute_daily_intake(logs, start_date, end_date, settings), end_date
        )
        .withColumns(
            {
                "if_even": col("days")
                * try_divide(sum_by_tenant("orders"), sum_by_tenant("days")),
                "recent": sum_if_enough_history("recent"),
                "earlier": sum_if_enough_history("earlier"),
            }
        )
        .where("if_even IS NOT NULL")
        .withColumns(
            {
                "pattern": _smoothed_ratio(
                    col("orders"), col("if_even"), PATTERN_PRIOR_ORDERS
                ),
                "growth": greatest(least(growth, lit(MAX_GROWTH)), lit(1 / MAX_GROWTH)),
            }
        )
        .withColumns(
            {
                "level": sum_by_tenant("weighted_orders")
                / sum_by_tenant(expr("weight * pattern")),
                "level_age": sum_by_tenant("weighted_age") / sum_by_tenant("weight"),
                "baseline_orders": sum_by_tenant("baseline") / BASELINE_DAYS,
            }
        )
    )
    forecast_dates = dates_between(
        lit(end_date + timedelta(days=1)), lit(end_date + timedelta(days=horizon))
    )
    periods_ahead = (
        datediff("report_date", lit(end_date)) + col("level_age")
    ) / BASELINE_DAYS
    forecast = col("level") * col("pattern") * F.pow("growth", periods_ahead)
    return (
        fitted.withColumn("report_date", explode(forecast_dates))
        .where(weekday("report_date") == col("weekday"))
        .select(
            "org_id",
            "report_date",
            forecast.alias("forecast_orders"),
            "baseline_orders",
        )
    )
