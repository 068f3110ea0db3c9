"""Concurrent players per game, inferred from cumulative playtime counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.times import DAY_SECONDS, epoch_date
from playshelf.operators import running
from playshelf.operators.ranking import first_per_key
from playshelf.plans.entities import get_consecutive_readings
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize


def play_sessions(playtime_df: DataFrame) -> DataFrame:
    """Infer one session per counter increase, ending at the reading and starting no earlier than the previous one."""
    minutes = F.col("minutes")
    previous_minutes = F.col("minutes_before")
    minutes_delta = F.when(minutes < previous_minutes, minutes).otherwise(
        minutes - previous_minutes
    )
    start = F.greatest(F.col("played_at") - minutes_delta * 60, "played_before").alias(
        "start"
    )
    return (
        get_consecutive_readings(playtime_df)
        .filter(minutes_delta > 0)
        .select("appid", start, F.col("played_at").alias("end"))
    )


def daily_peaks(sessions_df: DataFrame) -> DataFrame:
    """Compute peak concurrent sessions per game and day, and the time the peak is first reached.

    Start and end events are pre-aggregated per second, which bounds the rows per day even for the most played game.
    """
    events = F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias(
        "at", "change"
    )
    deltas_df = materialize(
        sessions_df.select("appid", events)
        .groupBy("appid", "at")
        .agg(F.sum("change").alias("change"))
    )
    aggregates = {
        "players": running.total("change"),
        "since": running.last_non_null("at"),
    }
    concurrency_df = running.with_preceding_aggregates(
        deltas_df, ["appid"], ["at"], F.floor(F.col("at") / DAY_SECONDS), **aggregates
    )

    first_day = F.floor(F.col("since") / DAY_SECONDS)
    last_day = F.floor((F.col("at") - 1) / DAY_SECONDS)
    daily_intervals_df = concurrency_df.filter("players > 0").withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    peak_at = F.greatest("since", F.col("day") * DAY_SECONDS)
    return first_per_key(
        daily_intervals_df, ["appid", "day"], [F.desc("players"), "since"]
    ).select(
        "appid",
        epoch_date(peak_at).alias("play_date"),
        F.col("players").alias("peak_players"),
        F.timestamp_seconds(peak_at).alias("peak_at"),
    )


def peak_concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent players for each game.

    Each counter increase is treated as one session ending at its play timestamp. Returns one row per game
    and day with an active session, with the exact peak and the time it was first reached.
    """
    return daily_peaks(play_sessions(Dataset(spark, data_dir).playtime))
