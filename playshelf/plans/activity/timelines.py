"""Play activity over time: daily minutes, play streaks and weekly cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF, TRACKING_START_DATE
from playshelf.functions.times import epoch_date, epoch_seconds, start_of_week
from playshelf.plans.entities import (
    HOLDING_KEY,
    explode_by_genre,
    get_consecutive_readings,
    get_play_readings,
)
from playshelf.sources.dataset import Dataset


def minutes_by_day(playtime_df: DataFrame) -> DataFrame:
    """Sum counter deltas per game and play date. A decrease is treated as a reset, so the delta is the new value."""
    is_reset = F.col("minutes") < F.col("minutes_before")
    minutes_delta = F.col("minutes") - F.when(is_reset, 0).otherwise(
        F.col("minutes_before")
    )
    per_account_df = (
        get_consecutive_readings(playtime_df)
        .groupBy(*HOLDING_KEY, epoch_date("played_at").alias("play_date"))
        .agg(F.sum(minutes_delta).alias("gain"), F.count_if(is_reset).alias("restarts"))
    )
    return per_account_df.groupBy("appid", "play_date").agg(
        F.sum("gain").alias("minutes"),
        F.count_if(F.col("gain") > 0).alias("players"),
        F.sum("restarts").alias("restarts"),
    )


def streaks(playtime_df: DataFrame) -> DataFrame:
    """Summarize each account's streaks of consecutive play days: streak count, longest streak and longest gap."""
    active_days_df = (
        get_play_readings(playtime_df)
        .select("account_id", epoch_date("played_at").alias("day"))
        .distinct()
    )
    # Each account has at most one row per calendar day here, so a plain window is safe.
    account_window = Window.partitionBy("account_id").orderBy("day")
    streak_days_df = active_days_df.withColumns(
        {
            "streak": F.unix_date("day") - F.row_number().over(account_window),
            "idle_days": F.datediff("day", F.lag("day").over(account_window)) - 1,
        }
    )
    streaks_df = streak_days_df.groupBy("account_id", "streak").agg(
        F.min("day").alias("start"),
        F.count("*").alias("days"),
        F.max("idle_days").alias("idle_days"),
    )
    return streaks_df.groupBy("account_id").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").cast("int").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("days"), "start")).alias("longest_start"),
        F.coalesce(F.max("idle_days"), F.lit(0)).alias("longest_break_days"),
    )


def retention_by_genre(
    playtime_df: DataFrame, details_df: DataFrame, tracking_began: date, as_of: date
) -> DataFrame:
    """Compute weekly retention by genre, grouping holdings into cohorts by the week of their first play.

    Holdings first played before ``tracking_began`` are excluded from all cohorts.
    """
    plays_df = get_play_readings(playtime_df).filter(
        F.col("played_at") < epoch_seconds(as_of)
    )
    history_df = plays_df.groupBy(*HOLDING_KEY).agg(
        F.min("played_at").alias("first_play"),
        F.collect_set(start_of_week(epoch_date("played_at"))).alias("weeks"),
    )
    eligible_df = history_df.filter(
        F.col("first_play") >= epoch_seconds(tracking_began)
    )
    active_weeks_df = eligible_df.select(
        "appid",
        F.array_min("weeks").alias("cohort_week"),
        F.explode("weeks").alias("week"),
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    per_game_df = active_weeks_df.groupBy("appid", "cohort_week", week_offset).count()
    cohort_keys = ["genre_id", "cohort_week"]
    retained_df = (
        explode_by_genre(per_game_df, details_df)
        .groupBy(*cohort_keys, "week_offset")
        .agg(F.sum("count").alias("retained"))
    )
    cohorts_df = retained_df.withColumn(
        "starts",
        F.first("retained").over(
            Window.partitionBy(*cohort_keys).orderBy("week_offset")
        ),
    )
    retention = F.col("retained") / F.col("starts")
    return cohorts_df.select(
        *cohort_keys, "week_offset", "starts", "retained", retention.alias("retention")
    )


def daily_play_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each game's daily playtime from cumulative counters.

    A holding's first reading is its baseline, and a decrease is treated as a counter reset. Returns one row per game
    and play date, with the minutes played, the number of accounts with a positive delta, and the number of resets.
    """
    return minutes_by_day(Dataset(spark, data_dir).playtime)


def play_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's streaks of consecutive play days.

    Returns one row per account that has played, with its active days, number of streaks, the length and start date
    of its longest streak, and the longest gap between streaks.
    """
    return streaks(Dataset(spark, data_dir).playtime)


def weekly_retention(
    spark: SparkSession,
    data_dir: str,
    tracking_began: date = TRACKING_START_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute weekly cohort retention to show which genres retain their players.

    Returns one row per genre, cohort week and week offset, with the cohort size and the count and share
    active in that week.
    """
    dataset = Dataset(spark, data_dir)
    return retention_by_genre(dataset.playtime, dataset.details, tracking_began, as_of)
