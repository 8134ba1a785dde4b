"""Model queries with default settings, trained through 2023 and evaluated on later years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exemptlake.models import forecast, outliers, regression, sectors, segments
from exemptlake.plans.tables import read
from exemptlake.schema import FILINGS, ORGANIZATIONS, PERSONNEL


def expected_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and actual top pay for each recent filing."""
    return regression.expected_pay(
        *read(spark, data_dir, PERSONNEL, FILINGS, ORGANIZATIONS)
    )


def deficit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent year's deficit probability from prior years, with the actual outcome."""
    return regression.deficit_risk(*read(spark, data_dir, FILINGS))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each organization's next revenue, with an 80% prediction interval and actuals."""
    (filings,) = read(spark, data_dir, FILINGS)
    return forecast.forecast_revenue(filings, regression.LAST_TRAINING_YEAR)


def sector_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each organization's sector letter from its name, alongside the recorded letter."""
    return sectors.predict_sector_from_name(*read(spark, data_dir, ORGANIZATIONS))


def funding_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster organizations into four segments by fee, donation and investment income shares."""
    return segments.cluster_funding_segments(*read(spark, data_dir, FILINGS))


def unusual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's outlier score relative to its peers and history, with the reason."""
    return outliers.score_filing_outliers(
        *read(spark, data_dir, FILINGS, PERSONNEL, ORGANIZATIONS)
    )
