"""Reports that train a model on the change logs and return its predictions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from casetally.models import decision_models, denial_reasons, forecast, modality
from casetally.run import Run


def denial_risk_model(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Predict denial risk for orders created since the cutoff, training on earlier orders."""
    return decision_models.denial_risk(
        run.logs(spark, data_dir), run.training_cutoff, run.settings
    )


def turnaround_model(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Predict hours to decision for each order created since the training cutoff."""
    logs = run.logs(spark, data_dir)
    return decision_models.expected_turnaround(logs, run.training_cutoff, run.settings)


def intake_forecast(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    holdout: timedelta = timedelta(weeks=2),
) -> DataFrame:
    """Forecast each tenant's daily orders for the two weeks after the period, to plan staffing.

    If the period has no end date, it ends ``holdout`` before the last complete day, so that the
    forecast can be validated against actuals.
    """
    start_date, end_date = run.finished_days
    training_end = end_date if run.last else end_date - holdout
    return forecast.intake_forecast(
        run.logs(spark, data_dir), start_date, training_end, settings=run.settings
    )


def denial_reason_topics(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Extract recurring reasons from denial comments, with the denied dollar amount for each."""
    return denial_reasons.denial_reasons(run.logs(spark, data_dir), run.settings)


def regimen_modality_classifier(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Predict the modality and value of regimen names that match no rate rule."""
    return modality.infer_modalities(run.logs(spark, data_dir), run.settings)
