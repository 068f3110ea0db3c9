"""Holding lifecycle metrics: time to first play, and weekly retention, reactivation and churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF, TRACKING_START_DATE
from playshelf.functions.times import epoch_date, start_of_week, utc_date
from playshelf.operators.totals import with_group_totals
from playshelf.plans.entities import (
    HOLDING_KEY,
    explode_by_genre,
    get_play_readings,
    parse_playtime_readings,
    has_play_activity,
)
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize

LIFECYCLE_STATES = ["started", "stayed", "returned", "lapsed"]


def days_to_first_play(playtime_df: DataFrame) -> DataFrame:
    """Compute ``days`` from acquisition to first play, or to the last ingestion date if ``was_played`` is false.

    Games seen on an account's first day are excluded, because their acquisition date is unknown.
    """
    ingest_date = utc_date("ingested_at")
    per_holding = parse_playtime_readings(playtime_df).groupBy(*HOLDING_KEY)
    per_holding = materialize(
        per_holding.agg(
            F.min(ingest_date).alias("seen_on"),
            F.min(F.when(has_play_activity(), ingest_date)).alias("played_on"),
        )
    )
    acquisitions_df = with_group_totals(
        per_holding, ["account_id"], joined_on=F.min("seen_on")
    ).filter("seen_on > joined_on")
    days = F.datediff(
        F.coalesce("played_on", playtime_df.agg(F.max(ingest_date)).scalar()), "seen_on"
    )
    return acquisitions_df.select(
        "appid", days.alias("days"), F.col("played_on").isNotNull().alias("was_played")
    )


def unplayed_survival_curves(
    durations_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    """Estimate the share of each genre's acquisitions that remains unplayed, by days since acquisition.

    Uses the Kaplan-Meier estimator: unplayed acquisitions are right-censored and count only for the days observed.
    """
    by_genre_and_duration = explode_by_genre(
        durations_df.groupBy(*durations_df.columns).count(), details_df
    ).groupBy("genre_id", "days")
    event_counts_df = by_genre_and_duration.agg(
        F.sum("count").alias("ended"),
        F.sum(F.col("count") * F.col("was_played").cast("int")).alias("first_plays"),
    )
    # Each genre has one row per duration here, so a plain window is safe.
    genre_window = Window.partitionBy("genre_id")
    at_risk_df = event_counts_df.withColumn(
        "waiting", F.sum("ended").over(genre_window.orderBy(F.desc("days")))
    )
    survival_rate = F.product(1 - F.col("first_plays") / F.col("waiting")).over(
        genre_window.orderBy("days")
    )
    return at_risk_df.select(
        "genre_id",
        "days",
        "waiting",
        "first_plays",
        survival_rate.alias("unplayed_share"),
    )


def weekly_lifecycle_counts(
    playtime_df: DataFrame, tracking_began: date, as_of: date
) -> DataFrame:
    """Count new, retained, reactivated and churned players per game and fully tracked week."""
    active_weeks_df = (
        get_play_readings(playtime_df)
        .select(*HOLDING_KEY, start_of_week(epoch_date("played_at")).alias("played"))
        .distinct()
    )
    # Each holding has at most one row per calendar week here, so a plain window is safe.
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("played")
    gap_days = F.datediff("played", F.lag("played").over(holding_window))
    next_week = F.date_add("played", 7)
    transitions_df = active_weeks_df.withColumns(
        {
            "arrival": F.when(gap_days.isNull(), "started")
            .when(gap_days == 7, "stayed")
            .otherwise("returned"),
            "departure": F.when(
                ~F.lead("played").over(holding_window).eqNullSafe(next_week), "lapsed"
            ),
        }
    )
    states_df = transitions_df.select(
        "appid",
        F.stack(F.lit(2), "played", "arrival", next_week, "departure").alias(
            "week", "flow"
        ),
    )
    tracked_df = states_df.dropna(subset="flow").filter(
        (F.col("week") >= tracking_began) & (F.date_add("week", 7) <= as_of)
    )
    return tracked_df.groupBy("appid", "week").agg(
        *[F.count_if(F.col("flow") == state).alias(state) for state in LIFECYCLE_STATES]
    )


def time_to_first_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves by genre for the time from acquisition to first play.

    Returns one row per genre and number of days, with the acquisitions still at risk, those first played on that day,
    and the estimated share that remains unplayed afterwards.
    """
    dataset = Dataset(spark, data_dir)
    return unplayed_survival_curves(
        days_to_first_play(dataset.playtime), dataset.details
    )


def weekly_player_flow(
    spark: SparkSession,
    data_dir: str,
    tracking_began: date = TRACKING_START_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Break down each game's weekly change in players by lifecycle state.

    A flat total can hide high churn. Returns one row per game and week with counts of new (``started``), retained
    (``stayed``), reactivated (``returned``) and churned (``lapsed``) players.
    """
    return weekly_lifecycle_counts(
        Dataset(spark, data_dir).playtime, tracking_began, as_of
    )
