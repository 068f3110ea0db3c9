"""Shared helpers for the machine learning jobs: logistic regression, evaluation and metrics reporting."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.operators import running
from playshelf.sources.lakehouse import Lakehouse, Table
from playshelf.sources.scratch import materialize_and_measure

log = logging.getLogger(__name__)

# Weights are rounded to this many decimal places so that task completion order cannot affect predictions.
WEIGHT_DECIMAL_PLACES = 4


def fit_logistic_regression(
    examples: DataFrame, feature_columns: Sequence[str], label_column: str
) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over the feature columns.

    If either class is missing from the training data, return the Laplace-smoothed positive rate as a constant.
    """
    train_df, stats = materialize_and_measure(
        examples.select(
            *feature_columns, F.col(label_column).cast("double").alias("label")
        ),
        size=F.count("*"),
        positives=F.count(F.when(F.col("label") == 1, 1)),
    )
    if not 0 < stats["positives"] < stats["size"]:
        return F.lit((stats["positives"] + 1) / (stats["size"] + 2))
    vectors = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(vectors)
    terms = [
        F.col(name) * round(float(weight), WEIGHT_DECIMAL_PLACES)
        for name, weight in zip(feature_columns, model.coefficients)
    ]
    return 1 / (
        1 + F.exp(-sum(terms, F.lit(round(model.intercept, WEIGHT_DECIMAL_PLACES))))
    )


def evaluate_classifier(predictions: DataFrame, label_column: str) -> DataFrame:
    """Return one row with the prediction count, the positive label count and the exact area under the ROC curve."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_probability = predictions.groupBy("probability").agg(
        F.count_if(label_column).alias("positives"),
        F.count_if(~F.col(label_column)).alias("negatives"),
    )
    cumulative_counts = running.with_preceding_aggregates(
        counts_by_probability,
        [],
        ["probability"],
        F.floor(F.col("probability") * 4096),
        below=running.total(negatives),
    )
    concordant_pairs = F.sum(
        positives * (F.coalesce("below", F.lit(0)) + negatives / 2)
    )
    return cumulative_counts.agg(
        F.sum(positives + negatives).alias("predictions"),
        F.sum(positives).alias("positives"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
    )


def report_metrics(lake: Lakehouse, table: Table, metrics: DataFrame) -> None:
    """Write a model's single row of evaluation metrics to ``table`` and log it."""
    log.info("%s: %s", table.name, lake.replace(table, metrics).first().asDict())
