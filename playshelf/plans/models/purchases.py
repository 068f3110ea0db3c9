"""Predict which newly acquired games will never be played."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.scalars import boolean
from playshelf.functions.times import start_of_day
from playshelf.operators.joins import join_lookup
from playshelf.plans.entities import (
    HOLDING_KEY,
    current_documents,
    parse_playtime_readings,
    has_play_activity,
)
from playshelf.plans.models.scoring import (
    evaluate_classifier,
    fit_logistic_regression,
    report_metrics,
)
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse, Table
from playshelf.sources.scratch import materialize_and_measure

PREDICTIONS = Table(
    "gold",
    "unplayed_purchases",
    "The chance that each newly acquired game is never played",
)
QUALITY = Table(
    "gold",
    "unplayed_purchases_quality",
    "How well the unplayed purchases were predicted",
)

FEATURES = [
    "account_odds",
    "game_odds",
    "account_size",
    "game_size",
    "is_free",
    "is_extra",
]
# Pseudo-count, in holdings, that smooths an account's or game's unplayed rate towards the overall rate.
PRIOR_HOLDINGS = 5


def _build_history_features(entity: str, overall_rate: float) -> dict[str, Column]:
    """Return the smoothed unplayed log-odds and the log count of an account's or game's other training holdings.

    Each training holding is excluded from its own statistics (leave-one-out) to prevent target leakage.
    """
    holding_count = F.coalesce(f"{entity}_held", F.lit(0)) - F.col("known").cast("int")
    unplayed_count = F.coalesce(f"{entity}_idle", F.lit(0)) - F.col("idle").cast("int")
    rate = (unplayed_count + PRIOR_HOLDINGS * overall_rate) / (
        holding_count + PRIOR_HOLDINGS
    )
    return {
        f"{entity}_odds": F.log(rate / (1 - rate)),
        f"{entity}_size": F.log1p(holding_count),
    }


def predict_unplayed_probabilities(
    playtime: DataFrame, details: DataFrame, cut_off: date
) -> DataFrame:
    """Return the unplayed probability and actual outcome for each holding first seen on or after ``cut_off``."""
    is_before_cut_off = F.col("ingested_at") < start_of_day(cut_off)
    holdings, stats = materialize_and_measure(
        parse_playtime_readings(playtime)
        .groupBy(*HOLDING_KEY)
        .agg(
            F.bool_or(is_before_cut_off).alias("known"),
            (
                F.bool_or(is_before_cut_off)
                & ~F.bool_or(is_before_cut_off & has_play_activity())
            ).alias("idle"),
            (~F.bool_or(has_play_activity())).alias("unplayed"),
        ),
        known=F.sum(F.col("known").cast("int")),
        idle=F.sum(F.col("idle").cast("int")),
    )
    overall_rate = ((stats["idle"] or 0) + 1) / ((stats["known"] or 0) + 2)

    game_features = current_documents(details.filter(is_before_cut_off)).select(
        "appid",
        boolean("is_free").cast("int").alias("is_free"),
        (F.col("type") != "game").cast("int").alias("is_extra"),
    )
    features = join_lookup(holdings, game_features, "appid").fillna(0)
    for entity, key in {"game": "appid", "account": "account_id"}.items():
        counts = F.count("*").alias(f"{entity}_held"), F.count_if("idle").alias(
            f"{entity}_idle"
        )
        history = holdings.filter("known").groupBy(key).agg(*counts)
        features = join_lookup(features, history, key).withColumns(
            _build_history_features(entity, overall_rate)
        )

    probability = fit_logistic_regression(features.filter("known"), FEATURES, "idle")
    return features.filter("NOT known").select(
        *HOLDING_KEY, "unplayed", probability.alias("probability")
    )


def predict_unplayed_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2025, 5, 15),
) -> DataFrame:
    """Estimate the probability that a newly acquired game is never played.

    The model is trained on account and game history before ``cut_off``; its evaluation metrics are stored and
    logged. Returns a row per later acquisition, with the ``probability`` and the actual outcome.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, out_dir)
    predictions = lake.replace(
        PREDICTIONS,
        predict_unplayed_probabilities(data.playtime, data.details, cut_off),
    )
    report_metrics(lake, QUALITY, evaluate_classifier(predictions, "unplayed"))
    return predictions
