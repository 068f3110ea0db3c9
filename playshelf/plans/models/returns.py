"""Predict whether an account returns to a recently played game."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.times import DAY_SECONDS, epoch_seconds, start_of_day
from playshelf.operators.totals import with_group_totals
from playshelf.plans.entities import HOLDING_KEY, deduplicate_plays, get_play_readings
from playshelf.plans.models.scoring import (
    evaluate_classifier,
    fit_logistic_regression,
    report_metrics,
)
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse, Table
from playshelf.sources.scratch import materialize

PREDICTIONS = Table(
    "gold",
    "returns",
    "The chance that an account plays a recent game again within two weeks",
)
QUALITY = Table("gold", "returns_quality", "How well the returns were predicted")

LOOKBACK = timedelta(days=28)
HORIZON = timedelta(days=14)
FEATURES = ["idle_days", "span_days", "plays", "momentum", "account_plays"]


def _filter_played_between(plays: DataFrame, start: date, end: date) -> DataFrame:
    return plays.filter(
        F.col("played_at").between(epoch_seconds(start), epoch_seconds(end) - 1)
    )


def _filter_ingested_before(plays: DataFrame, cut_off: date) -> DataFrame:
    return plays.filter(F.col("ingested_at") < start_of_day(cut_off))


def build_return_features(plays: DataFrame, as_of: date) -> DataFrame:
    """Build point-in-time features at ``as_of`` and the ``came_back`` label for each recently played holding."""
    age_days = (epoch_seconds(as_of) - F.col("played_at")) / DAY_SECONDS
    holding_features = (
        _filter_played_between(
            _filter_ingested_before(plays, as_of), as_of - LOOKBACK, as_of
        )
        .groupBy(*HOLDING_KEY)
        .agg(
            F.log1p(F.min(age_days)).alias("idle_days"),
            F.log1p(F.max(age_days) - F.min(age_days)).alias("span_days"),
            F.log(F.count("*")).alias("plays"),
            F.log(F.sum(F.exp(-age_days / 7).cast("decimal(8,6)"))).alias("momentum"),
            F.count("*").alias("count"),
        )
    )
    positive_labels = (
        _filter_played_between(plays, as_of, as_of + HORIZON)
        .select(*HOLDING_KEY)
        .distinct()
        .withColumn("came_back", F.lit(True))
    )
    features = with_group_totals(
        holding_features, ["account_id"], account_plays=F.log(F.sum("count"))
    )
    return features.join(positive_labels, HOLDING_KEY, "left").fillna(False)


def predict_return_probabilities(playtime: DataFrame, cut_off: date) -> DataFrame:
    """Compute the return probability and actual outcome for each holding played within ``LOOKBACK`` before ``cut_off``.

    The model is trained on features from one horizon earlier, whose labels are known by the cut-off.
    """
    train_as_of = cut_off - HORIZON
    readings = _filter_played_between(
        get_play_readings(playtime), train_as_of - LOOKBACK, cut_off + HORIZON
    )
    plays = materialize(deduplicate_plays(readings))
    probability = fit_logistic_regression(
        build_return_features(_filter_ingested_before(plays, cut_off), train_as_of),
        FEATURES,
        "came_back",
    )
    return build_return_features(plays, cut_off).select(
        *HOLDING_KEY, "came_back", probability.alias("probability")
    )


def predict_return_to_game(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2025, 6, 1),
) -> DataFrame:
    """Estimate the probability that a game played in the last four weeks is played again in the next two.

    The model uses only data ingested before ``cut_off``; its evaluation metrics are stored and logged. Returns a row
    per account and recently played game, with the ``probability`` and the actual outcome.
    """
    lake = Lakehouse.at(spark, out_dir)
    predictions = lake.replace(
        PREDICTIONS,
        predict_return_probabilities(Dataset(spark, data_dir).playtime, cut_off),
    )
    report_metrics(lake, QUALITY, evaluate_classifier(predictions, "came_back"))
    return predictions
