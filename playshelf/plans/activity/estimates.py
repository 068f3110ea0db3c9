"""Approximate distinct counts and quantiles from compact, mergeable sketches instead of every account or value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.functions.times import epoch_date
from playshelf.plans.entities import (
    explode_by_genre,
    holdings,
    is_played,
    get_play_readings,
)
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.lakehouse import Lakehouse, Table

DAILY_PLAYER_SKETCHES = Table(
    "gold",
    "daily_player_sketches",
    "A HyperLogLog sketch of each game's players per day of play",
)

# 2 ** 13 registers: at most 8 KB per sketch, for a standard error of about 1.2%.
SKETCH_BITS = 13
PERIOD_DAYS = [1, 7, 28]
QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_player_sketches(playtime_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct players per game and day."""
    by_game_and_day = get_play_readings(playtime_df).groupBy(
        "appid", epoch_date("played_at").alias("play_date")
    )
    return by_game_and_day.agg(
        F.hll_sketch_agg("account_id", SKETCH_BITS).alias("sketch")
    )


def estimate_active_players(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct players over the rolling windows ending on each day, using only the daily sketches."""

    def estimate_players(days: int) -> Column:
        # A game has one sketch per calendar day, so its window partition is small regardless of popularity.
        rolling_window = (
            Window.partitionBy("appid").orderBy("day").rangeBetween(1 - days, 0)
        )
        sketch = (
            F.col("sketch")
            if days == 1
            else F.hll_union_agg("sketch").over(rolling_window)
        )
        return F.hll_sketch_estimate(sketch).alias(f"players_{days}d")

    return sketches_df.withColumn("day", F.unix_date("play_date")).select(
        "appid", "play_date", *map(estimate_players, PERIOD_DAYS)
    )


def estimate_playtime_quantiles(
    playtime_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    """Count played holdings per genre and estimate quantiles of their minutes."""
    quantiles = F.percentile_approx(
        "minutes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_genre = explode_by_genre(
        holdings(playtime_df).filter(is_played()), details_df
    ).groupBy("genre_id")
    return by_genre.agg(
        F.count("*").alias("holdings"),
        *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def approx_active_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each game's distinct players over the last 1, 7 and 28 days.

    Daily distinct counts are not additive, but the stored daily sketches can be merged over any period. Returns one
    row per game and play date. The typical error is about 1%.
    """
    sketches_df = daily_player_sketches(
        repartition_for_parsing(Dataset(spark, data_dir).playtime)
    )
    return estimate_active_players(
        Lakehouse.at(spark, out_dir).replace(DAILY_PLAYER_SKETCHES, sketches_df)
    )


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of minutes per played game, by genre.

    The mean would be misleading, because a few players account for most of the playtime. Returns one row per genre.
    """
    dataset = Dataset(spark, data_dir)
    return estimate_playtime_quantiles(dataset.playtime, dataset.details)
