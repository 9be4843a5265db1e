"""Predict the denial risk and turnaround time of a new order's first decision.

Both models use target encoding: each feature value gets an effect, the smoothed deviation of its
orders from the global mean. Effects are stored in a DataFrame, so cardinality is not limited. A
generalized linear model then learns a coefficient per feature kind. Training is deterministic and
takes only a few passes over the data.

Statuses dated at or after the cutoff are filtered out first to prevent data leakage.
"""

from collections.abc import Callable
from datetime import datetime
from itertools import compress

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    datediff,
    expm1,
    format_string,
    greatest,
    inline,
    lit,
    log1p,
    md5,
    struct,
    to_json,
    transform,
    unhex,
    unix_millis,
    when,
)

from casetally.functions.text import words
from casetally.plans.cases import get_cohort_orders
from casetally.plans.decisions import with_first_decision
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs
from casetally.sources.scratch import cached, broadcast_if_small, materialize

CATEGORICAL_FEATURES = ("org_id", "modality", "lead_band")
FEATURE_KINDS = (*CATEGORICAL_FEATURES, "word")

# Rarer words are mostly reference numbers or typos, whose effect would just encode their own label.
MIN_WORD_ORDERS = 10
# Pseudo-count of average orders added to each feature value, shrinking rare ones towards the mean.
PRIOR_ORDERS = 20

# Lower bounds of the lead time bands, in days from order creation to the appointment.
LEAD_DAY_BANDS = (0, 3, 8, 15, 31)

# Orders with the same values in these columns have identical features.
_GROUP_KEY = ("org_id", "regimen_name", "lead_band")


def _get_orders_with_lead_band(logs: ChangeLogs, settings: Settings) -> DataFrame:
    lead_days = datediff("date_of_service", "report_date")
    band = sum((lead_days >= days).cast("int") for days in LEAD_DAY_BANDS)
    return get_cohort_orders(logs, settings).withColumn("lead_band", band)


def _extract_features(orders: DataFrame, settings: Settings) -> DataFrame:
    """Explode tenant, modality, lead band and regimen words into (``kind``, ``trait``) rows."""

    def build_feature(kind: str, value: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), format_string("%s", value).alias("trait")
        )

    categorical_features = array(
        *(build_feature(name, col(name)) for name in CATEGORICAL_FEATURES)
    )
    word_features = transform(
        words("regimen_name"), lambda word: build_feature("word", word)
    )
    priced = settings.with_price(orders).withColumn("alike", _hash_group_key())
    return priced.select("*", inline(concat(categorical_features, word_features))).drop(
        *_GROUP_KEY
    )


def _hash_group_key() -> Column:
    """Hash the ``_GROUP_KEY`` columns to avoid repeating a long regimen name for each word."""
    return unhex(md5(to_json(struct(*_GROUP_KEY))))


def _compute_feature_effects(features: DataFrame, global_mean: float) -> DataFrame:
    residual_sum = F.sum(col("orders") * (col("label") - global_mean))
    order_count = F.sum("orders")
    return (
        features.groupBy("kind", "trait")
        .agg(
            F.round(residual_sum / (order_count + PRIOR_ORDERS), 12).alias("effect"),
            order_count.alias("seen"),
        )
        .where((col("kind") != "word") | (col("seen") >= MIN_WORD_ORDERS))
        .drop("seen")
    )


def _average_effects_by_kind(
    features: DataFrame, effects: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Average each order group's effects by feature kind, ignoring unseen feature values."""
    means = (
        avg(when(col("kind") == kind, col("effect"))).alias(kind)
        for kind in FEATURE_KINDS
    )
    joined = features.join(effects, ["kind", "trait"], "left")
    return (
        joined.groupBy("alike", *passthrough_cols)
        .agg(*means)
        .fillna(0.0, list(FEATURE_KINDS))
    )


def _get_orders_decided_before(
    logs: ChangeLogs, cutoff: datetime, settings: Settings
) -> DataFrame:
    logs_before_cutoff = logs.where(col("source_timestamp") < unix_millis(lit(cutoff)))
    orders = _get_orders_with_lead_band(logs, settings).where(
        col("created_at") < cutoff
    )
    return with_first_decision(orders, logs_before_cutoff, settings)


def _fit(
    examples: DataFrame,
    target: Column,
    family: str,
    no_evidence: float,
    settings: Settings,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a model and return a function that adds a ``prediction`` column to orders.

    If no feature varies, the prediction is the mean label, or ``no_evidence`` for empty input.
    Orders are pre-aggregated to one weighted row per group key, so the cost of each training pass
    does not grow with order volume.
    """
    order_groups = examples.groupBy(*_GROUP_KEY).agg(
        count("*").alias("orders"), avg(target.cast("double")).alias("label")
    )
    with cached(order_groups):
        order_count, global_mean = order_groups.selectExpr(
            "sum(orders)", "sum(orders * label) / sum(orders)"
        ).first()
        global_mean = global_mean if order_count else no_evidence
        features = _extract_features(order_groups, settings)
        effects = broadcast_if_small(_compute_feature_effects(features, global_mean))
        training_df = materialize(
            _average_effects_by_kind(features, effects, "orders", "label")
        )
    has_variance = training_df.agg(
        *(F.min(kind) < F.max(kind) for kind in FEATURE_KINDS)
    ).first()
    if not any(has_variance):
        return lambda orders: orders.withColumn("prediction", lit(global_mean))
    assembler = VectorAssembler(
        inputCols=list(compress(FEATURE_KINDS, has_variance)), outputCol="features"
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="orders", regParam=1 / order_count
    )
    model = estimator.fit(assembler.transform(training_df))

    def predict(orders: DataFrame) -> DataFrame:
        encoded_df = _average_effects_by_kind(
            _extract_features(orders.select(*_GROUP_KEY).distinct(), settings), effects
        )
        predictions = model.transform(assembler.transform(encoded_df)).select(
            "alike", "prediction"
        )
        return orders.withColumn("alike", _hash_group_key()).join(
            broadcast_if_small(predictions), "alike"
        )

    return predict


def denial_risk(
    logs: ChangeLogs, cutoff: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the first-decision denial probability for orders created at or after the cutoff."""
    is_denied = settings.lists("denied_statuses", "decision")
    examples = _get_orders_decided_before(logs, cutoff, settings)
    predict = _fit(examples, is_denied, "binomial", no_evidence=0.5, settings=settings)
    scored = predict(
        _get_orders_with_lead_band(logs, settings).where(col("created_at") >= cutoff)
    )
    return scored.select(
        "org_id", "order_id", col("prediction").alias("denial_probability")
    )


def expected_turnaround(
    logs: ChangeLogs, cutoff: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the typical hours to first decision for orders created at or after the cutoff.

    The target is ``ln(1 + hours)``, so that a few orders that took weeks do not dominate the fit.
    """
    examples = _get_orders_decided_before(logs, cutoff, settings).where("hours >= 0")
    predict = _fit(
        examples, log1p("hours"), "gaussian", no_evidence=0.0, settings=settings
    )
    scored = predict(
        _get_orders_with_lead_band(logs, settings).where(col("created_at") >= cutoff)
    )
    hours = greatest(expm1("prediction"), lit(0.0))
    return scored.select("org_id", "order_id", hours.alias("predicted_hours"))
