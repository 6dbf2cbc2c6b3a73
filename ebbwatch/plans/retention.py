"""Queries for retention curves, revenue forecasts and churn prediction."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import churn_model, retention
from ebbwatch.sources.tables import read_table


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers retained beyond each month of tenure, by contract type."""
    return retention.compute_survival_curves(read_table(spark, data_dir, "subscribers"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast retention and revenue for currently active customers over the next 12 months."""
    return retention.forecast_retention(read_table(spark, data_dir, "subscribers"))


def churn_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each exported account's churn probability with a model trained on subscribers."""
    return _score_accounts(spark, data_dir).select(
        "row_no", "customer_id", "churn_probability"
    )


def churn_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn, using the exported accounts as a holdout set."""
    return churn_model.build_calibration_table(_score_accounts(spark, data_dir))


def _score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = churn_model.to_customer_schema(
        read_table(spark, data_dir, "account_extract")
    )
    return churn_model.with_churn_probability(
        accounts, read_table(spark, data_dir, "subscribers")
    )
