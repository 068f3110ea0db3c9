"""Sale frequency and the effect of discounts on player counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.functions.scalars import integer
from playshelf.functions.times import DAY_SECONDS, WEEK_SECONDS
from playshelf.operators import running
from playshelf.operators.joins import join_lookup
from playshelf.plans.entities import (
    HOLDING_KEY,
    get_play_readings,
    deduplicate_versions,
)
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize


def discounts_with_previous(details_df: DataFrame) -> DataFrame:
    """Return each game version's ``discount_percent`` (0 if none) with the previous version's discount and timestamp."""
    discount_percent = F.greatest(
        integer("price_overview.discount_percent"), F.lit(0)
    ).alias("discount_percent")
    history_df = deduplicate_versions(details_df).select(
        "appid", F.col("ingested_at").alias("started_at"), discount_percent
    )
    aggregates = {
        "percent_before": running.last_non_null("discount_percent"),
        "seen_before": running.last_non_null("started_at"),
    }
    return running.with_preceding_aggregates(
        history_df,
        ["appid"],
        ["started_at"],
        running.minute("started_at"),
        **aggregates,
    )


def _is_sale_start() -> Column:
    return (F.col("discount_percent") > 0) & (F.col("percent_before") == 0)


def discount_starts(details_df: DataFrame) -> DataFrame:
    """Return the versions at which a game changes from undiscounted to discounted."""
    return (
        discounts_with_previous(details_df)
        .filter(_is_sale_start())
        .select("appid", "started_at", "discount_percent")
    )


def sale_history(details_df: DataFrame) -> DataFrame:
    """Summarize each game's sale history. A version is considered valid until the next one is ingested."""
    duration_seconds = F.unix_seconds("started_at") - F.unix_seconds("seen_before")
    sale_seconds = F.when(F.col("percent_before") > 0, duration_seconds).otherwise(0)
    sale_stats_df = (
        discounts_with_previous(details_df)
        .groupBy("appid")
        .agg(
            F.count_if(_is_sale_start()).alias("sales"),
            F.max(F.when(_is_sale_start(), F.col("started_at"))).alias("last_sale_at"),
            F.try_divide(F.sum(sale_seconds), F.sum(duration_seconds)).alias(
                "time_on_sale"
            ),
            F.max("discount_percent").alias("deepest_percent"),
            F.max_by("discount_percent", "started_at").alias("current_percent"),
        )
    )
    max_discount = F.col("deepest_percent")
    advice = F.when(max_discount == 0, "never_on_sale").when(
        F.col("current_percent") < max_discount, "wait"
    )
    return sale_stats_df.withColumn("advice", advice.otherwise("buy_now"))


def audience_changes(plays_df: DataFrame) -> DataFrame:
    """Compute the net ``change`` per ``second`` in each game's rolling 7-day active players.

    An account becomes active when it plays and inactive a week later, unless it plays again. Plays within one
    calendar week are less than a week apart, so only the first and last of each week are needed.
    """
    weekly_df = plays_df.groupBy(
        *HOLDING_KEY, F.floor(F.col("played_at") / WEEK_SECONDS).alias("week")
    ).agg(
        F.min("played_at").alias("joins"),
        (F.max("played_at") + WEEK_SECONDS).alias("leaves"),
    )
    previous_end = F.lag("leaves").over(
        Window.partitionBy(*HOLDING_KEY).orderBy("week")
    )
    intervals_df = weekly_df.withColumn("joins", F.greatest("joins", previous_end))
    deltas_df = intervals_df.select(
        "appid",
        F.stack(F.lit(2), "joins", F.lit(1), "leaves", F.lit(-1)).alias(
            "second", "change"
        ),
    )
    return deltas_df.groupBy("appid", "second").agg(F.sum("change").alias("change"))


def play_lift(details_df: DataFrame, playtime_df: DataFrame) -> DataFrame:
    """Compare distinct players in the week before and the week after each discount starts.

    Both counts come from a running sum of 7-day active players, read at the start and a week later. Plays are never
    joined to individual discounts, which avoids fan-out for popular games that are often on sale.
    """
    starts_df = materialize(discount_starts(details_df))
    plays_df = join_lookup(
        get_play_readings(playtime_df),
        starts_df.select("appid").distinct(),
        "appid",
        "left_semi",
    )
    # The last whole second strictly before the discount starts.
    cutoff = F.unix_seconds(F.timestamp_micros(F.unix_micros("started_at") - 1))
    sample_points = F.stack(
        F.lit(2), cutoff, F.lit("before"), cutoff + WEEK_SECONDS, F.lit("after")
    ).alias("second", "side")
    events_df = audience_changes(plays_df).unionByName(
        starts_df.select("*", sample_points), allowMissingColumns=True
    )
    # Change events have a null side, so they sort before sample points in the same second.
    active_players_df = running.with_preceding_aggregates(
        events_df,
        ["appid"],
        ["second", "side"],
        F.floor(F.col("second") / DAY_SECONDS),
        audience=running.total("change"),
    )
    player_counts = [
        F.coalesce(
            F.max(F.when(F.col("side") == side, F.col("audience"))), F.lit(0)
        ).alias(f"players_{side}")
        for side in ("before", "after")
    ]
    discounts_df = (
        active_players_df.dropna(subset="side")
        .groupBy(*starts_df.columns)
        .agg(*player_counts)
    )
    return discounts_df.withColumn(
        "lift", F.try_divide("players_after", "players_before")
    )


def discount_play_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lift in a game's player count after each discount.

    Returns one row per discount start, with the distinct players in the seven days before and after, and their
    ratio as ``lift``.
    """
    dataset = Dataset(spark, data_dir)
    return play_lift(dataset.details, dataset.playtime)


def sale_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend buying now or waiting for a sale, based on each game's discount history.

    Returns one row per game with its number of sales, share of time on sale, maximum and current discount, and
    ``advice``: ``buy_now`` at the maximum discount, ``wait`` below it, or ``never_on_sale``.
    """
    return sale_history(Dataset(spark, data_dir).details)
