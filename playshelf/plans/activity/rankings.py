"""Rankings of the most played games: overall and by account, publisher and week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF, TRACKING_START_DATE
from playshelf.functions.lists import first_trimmed_element
from playshelf.functions.scalars import empty_to_null
from playshelf.functions.times import epoch_date, epoch_seconds, start_of_week
from playshelf.operators.joins import join_lookup
from playshelf.operators.ranking import top_per_key
from playshelf.operators.totals import median_from_histogram, with_global_rank
from playshelf.plans.entities import (
    current_documents,
    holdings,
    is_played,
    get_play_readings,
)
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize


def most_played(playtime_df: DataFrame, details_df: DataFrame, limit: int) -> DataFrame:
    """Return each account's top ``limit`` games by playtime, with their ranks and names."""
    top_games_df = top_per_key(
        holdings(playtime_df).filter(is_played()),
        ["account_id"],
        [F.desc("minutes"), "appid"],
        limit,
    )
    enriched_df = join_lookup(
        top_games_df, current_documents(details_df).select("appid", "name"), "appid"
    )
    return enriched_df.select("account_id", "place", "appid", "name", "minutes")


def leaderboard(playtime_df: DataFrame) -> DataFrame:
    """Compute each game's owners, players, total and exact median minutes, share of all minutes and global rank."""
    histogram_df = materialize(
        holdings(playtime_df).groupBy("appid", "minutes").count()
    )
    count = F.col("count")
    weighted_minutes = F.col("count") * F.col("minutes")
    game_totals_df = histogram_df.groupBy("appid").agg(
        F.sum(count).alias("owners"),
        F.sum(F.when(is_played(), count).otherwise(0)).alias("players"),
        F.sum(weighted_minutes).alias("minutes"),
    )
    medians_df = median_from_histogram(
        histogram_df.filter(is_played()), ["appid"], "minutes"
    )
    return (
        with_global_rank(game_totals_df, "minutes")
        .join(medians_df, "appid", "left")
        .select(
            *game_totals_df.columns,
            F.col("median").alias("median_minutes"),
            F.try_divide(
                100.0 * F.col("minutes"),
                histogram_df.agg(F.sum(weighted_minutes)).scalar(),
            ).alias("share_percent"),
            "place",
        )
    )


def publisher_totals(playtime_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Aggregate games, distinct players and minutes per publisher, with its top game's share of those minutes."""
    publisher = empty_to_null(first_trimmed_element("publishers")).alias("publisher")
    holdings_df = join_lookup(
        holdings(playtime_df),
        current_documents(details_df).select("appid", publisher),
        "appid",
    )
    # Sum each publisher's minutes per game and per account in a single pass.
    grouping_sets = [["publisher", "appid"], ["publisher", "account_id"]]
    grouped = holdings_df.groupingSets(
        grouping_sets, "publisher", "appid", "account_id"
    )
    game_minutes = F.when(F.col("appid").isNotNull(), F.col("minutes"))
    return (
        grouped.agg(F.sum("minutes").alias("minutes"))
        .groupBy("publisher")
        .agg(
            F.count("appid").alias("games"),
            F.count(F.when(is_played(), F.col("account_id"))).alias("players"),
            F.sum(game_minutes).alias("minutes"),
            F.max_by("appid", F.struct(game_minutes, -F.col("appid"))).alias(
                "top_appid"
            ),
            F.try_divide(F.max(game_minutes), F.sum(game_minutes)).alias("top_share"),
        )
    )


def top_weekly_gainers(
    playtime_df: DataFrame, tracking_began: date, as_of: date, limit: int
) -> DataFrame:
    """Return each week's top ``limit`` games by week-over-week player gain. Both weeks must be fully tracked."""
    is_tracked = F.col("played_at").between(
        epoch_seconds(tracking_began), epoch_seconds(as_of) - 1
    )
    by_game_and_week = (
        get_play_readings(playtime_df)
        .filter(is_tracked)
        .groupBy("appid", start_of_week(epoch_date("played_at")).alias("week"))
    )
    # Each game has one row per calendar week here, so a plain window is safe.
    previous_week_window = (
        Window.partitionBy("appid").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    gains_df = by_game_and_week.agg(
        F.count_distinct("account_id").alias("players")
    ).withColumn(
        "gain",
        F.col("players")
        - F.coalesce(F.max("players").over(previous_week_window), F.lit(0)),
    )
    is_comparable = (F.date_sub("week", 7) >= tracking_began) & (
        F.date_add("week", 7) <= as_of
    )
    top_gainers_df = top_per_key(
        gains_df.filter(is_comparable).filter("gain > 0"),
        ["week"],
        [F.desc("gain"), "appid"],
        limit,
    )
    return top_gainers_df.select("week", "place", "appid", "players", "gain")


def top_games_per_account(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List each account's top games by playtime.

    Returns up to ``count`` played games per account, ranked by ``place``, with their names and minutes. Ties are
    broken by ascending ``appid``.
    """
    dataset = Dataset(spark, data_dir)
    return most_played(dataset.playtime, dataset.details, count)


def game_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all games by total minutes played.

    Comparing the exact median with the total distinguishes broad appeal from a few heavy players. Returns one row per
    owned game with its owners, players and share of all minutes; ties share a ``place``.
    """
    return leaderboard(Dataset(spark, data_dir).playtime)


def publisher_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's playtime and how concentrated it is in one game.

    A game is attributed to its first listed publisher, or to null if it has none. Returns one row per publisher with
    its games, distinct players and minutes, and its most played game's share of those minutes.
    """
    dataset = Dataset(spark, data_dir)
    return publisher_totals(dataset.playtime, dataset.details)


def trending_games(
    spark: SparkSession,
    data_dir: str,
    tracking_began: date = TRACKING_START_DATE,
    as_of: date = AS_OF,
    count: int = 10,
) -> DataFrame:
    """List the games with the largest week-over-week player gain for each week.

    Partially tracked weeks are not compared. Returns up to ``count`` games per week, ranked by ``place``.
    """
    return top_weekly_gainers(
        Dataset(spark, data_dir).playtime, tracking_began, as_of, count
    )
