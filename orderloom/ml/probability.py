"""Logistic regression shared by the binary classification models."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import checkpoint


def predict_probability(
    training_df: DataFrame, scoring_df: DataFrame, terms: str, output_col: str
) -> DataFrame:
    """Fit a logistic regression on the R-style formula ``terms`` and add its predictions to ``scoring_df``.

    Each training row aggregates ``cases`` observations, of which ``positives`` have a positive label. If
    the training set is empty or has only one class, every row gets the Laplace-smoothed base rate.
    """
    training_df = checkpoint(
        training_df.withColumn("rate", F.expr("positives / cases"))
    )
    cases, positives = training_df.selectExpr(
        "coalesce(sum(cases), 0)", "coalesce(sum(positives), 0)"
    ).first()
    if positives in (0, cases):
        return scoring_df.withColumn(output_col, F.lit((positives + 1) / (cases + 2)))

    formula = RFormula(
        formula=f"rate ~ {terms}",
        handleInvalid="keep",
        stringIndexerOrderType="alphabetAsc",
    )
    # Iteratively reweighted least squares converges in a few passes. The L2 penalty, equivalent to about
    # a tenth of an observation, keeps the coefficients finite under perfect separation.
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="cases",
        regParam=0.1 / cases,
        tol=1e-3,
        predictionCol=output_col,
    )
    model = Pipeline(stages=[formula, regression]).fit(training_df)
    # Round off floating-point noise that depends on task completion order.
    return model.transform(scoring_df).select(
        *scoring_df.columns, F.round(output_col, 9).alias(output_col)
    )
