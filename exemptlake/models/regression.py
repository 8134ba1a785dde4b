"""Regression models for pay and deficits, trained on earlier years and applied to later ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from string import ascii_uppercase

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    lag,
    lit,
    tanh,
    try_divide,
)

from exemptlake.functions.columns import coalesce_zero
from exemptlake.reports.filings import yearly_filings
from exemptlake.reports.organizations import with_sector
from exemptlake.reports.personnel import top_pay_by_filing
from exemptlake.session import materialize

log = logging.getLogger(__name__)

LAST_TRAINING_YEAR = 2023


def _predict_later_years(
    examples_df: DataFrame,
    output_columns: Sequence[str],
    label: Column,
    features: Sequence[Column],
    estimator: GeneralizedLinearRegression,
    last_training_year: int,
    fallback: Column,
) -> DataFrame:
    """Fit on the training years and predict later ones, using ``fallback`` if no training data."""
    feature_array = array(*features).cast("array<double>").alias("inputs")
    features_df = materialize(
        examples_df.select(
            *output_columns, label.cast("double").alias("label"), feature_array
        )
    )
    features_df = features_df.withColumn("features", array_to_vector(col("inputs")))
    is_training = col("tax_prd_yr") <= last_training_year
    training_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)
    if training_df.isEmpty():
        return scoring_df.select(*output_columns, fallback.alias("prediction"))
    model = estimator.fit(training_df)
    if model.summary.numIterations >= estimator.getMaxIter():
        log.warning(
            "The regression used all of its %d iterations", estimator.getMaxIter()
        )
    return model.transform(scoring_df).select(*output_columns, "prediction")


def expected_pay(
    personnel: DataFrame,
    filings: DataFrame,
    organizations: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Return the expected and actual top pay for each filing after ``last_training_year``.

    Fits a ridge regression of log pay on the year, the sector, and the logs of revenue, expenses,
    assets and employee count. No compensation field is used as a feature.
    """
    examples_df = with_sector(filings.filter("totrevenue > 0"), organizations).join(
        top_pay_by_filing(personnel), "id"
    )
    features = [
        F.log("totrevenue"),
        coalesce(F.log("totfuncexpns"), F.log("totrevenue")),
        coalesce(F.log("totassetsend"), F.log("totrevenue")),
        coalesce_zero(F.log("noemployees")),
        F.log("noemployees").isNull().cast("int"),
        col("tax_prd_yr") - last_training_year,
        *(expr(f"int(ntee_letter = '{letter}')") for letter in ascii_uppercase),
    ]
    output_columns = ["id", "ein", "tax_prd_yr", "top_pay"]
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=1e-3)
    predictions_df = _predict_later_years(
        examples_df,
        output_columns,
        F.log("top_pay"),
        features,
        estimator,
        last_training_year,
        F.log(lit(1e5)),
    )
    predicted_pay = expr("exp(least(greatest(prediction, 0), 43))")
    return predictions_df.select(
        col("id").alias("filing_id"),
        *output_columns[1:],
        predicted_pay.alias("expected_pay"),
        (col("top_pay") / predicted_pay).alias("pay_ratio"),
    )


def deficit_risk(
    filings: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
    max_iterations: int = 25,
) -> DataFrame:
    """Return the deficit probability and actual outcome for each year after ``last_training_year``.

    Only years that directly follow a filed year are scored. Fits a logistic regression using only
    the EIN's earlier years: its last and mean margin, whether and how often it was in deficit, and
    its size. Logs a warning if the fit reaches ``max_iterations``.
    """
    year_window = Window.partitionBy("ein").orderBy("tax_prd_yr")
    prior_years_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    # Reporting errors make some margins huge, and tanh keeps them from dominating the fit.
    margin = tanh(5 * coalesce_zero(try_divide("surplus", F.abs("totrevenue"))))
    deficit = col("in_deficit").cast("int")
    history_features = {
        "last_margin": lag(margin).over(year_window),
        "mean_margin": avg(margin).over(prior_years_window),
        "last_deficit": lag(deficit).over(year_window),
        "deficit_share": avg(deficit).over(prior_years_window),
        "last_size": coalesce_zero(F.log(lag("totrevenue").over(year_window))),
    }
    examples_df = (
        yearly_filings(filings)
        .withColumn("in_deficit", col("totfuncexpns") > col("totrevenue"))
        .filter("in_deficit IS NOT NULL")
        .withColumns(
            {**history_features, "last_year": lag("tax_prd_yr").over(year_window)}
        )
        .filter("last_year = tax_prd_yr - 1")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-4, maxIter=max_iterations, tol=1e-3
    )
    return _predict_later_years(
        examples_df,
        ["ein", "tax_prd_yr", "in_deficit"],
        deficit,
        [col(name) for name in history_features],
        estimator,
        last_training_year,
        lit(0.5),
    ).withColumnRenamed("prediction", "risk")
