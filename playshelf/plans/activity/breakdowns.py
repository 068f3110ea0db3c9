"""Ownership and playtime breakdowns by genre, category, platform and DLC."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.lists import distinct_integers
from playshelf.functions.scalars import integer, latest_value
from playshelf.operators.joins import join_lookup
from playshelf.plans.entities import (
    HOLDING_KEY,
    current_documents,
    holdings,
    get_owned_games,
    parse_playtime_readings,
)
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.scratch import materialize

PLATFORM_COUNTERS = {
    "windows": "playtime_windows_forever",
    "mac": "playtime_mac_forever",
    "linux": "playtime_linux_forever",
    "deck": "playtime_deck_forever",
    "offline": "playtime_disconnected",
}


def _explode_with_rollup(ids_col: str) -> Column:
    """Explode an array into one row per id, plus a null row for the rollup across all ids."""
    rollup_marker = F.array(F.lit(None).cast("bigint"))
    return F.explode(F.coalesce(F.concat(ids_col, rollup_marker), rollup_marker))


def label_totals(playtime_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Aggregate holdings, accounts and minutes by genre, by category, by both and overall.

    A cube over exploded labels would count a holding once per label at the coarser grains. Here each
    holding is counted exactly once in every group it belongs to.
    """
    labels_df = current_documents(details_df).select(
        "appid",
        distinct_integers("genres.id").alias("genre_ids"),
        distinct_integers("categories.id").alias("category_ids"),
    )
    # Co-locate each account's holdings so that partial aggregation shuffles it once per group instead of once per game.
    totals_df = (
        join_lookup(holdings(playtime_df), labels_df, "appid")
        .hint("rebalance", "account_id")
        .withColumn("genre_id", _explode_with_rollup("genre_ids"))
        .withColumn("category_id", _explode_with_rollup("category_ids"))
        .groupBy("genre_id", "category_id")
        .agg(
            F.count("*").alias("holdings"),
            F.count_distinct("account_id").alias("accounts"),
            F.sum("minutes").alias("minutes"),
        )
    )
    has_genre = F.col("genre_id").isNotNull()
    has_category = F.col("category_id").isNotNull()
    grain = (
        F.when(has_genre & has_category, "both")
        .when(has_genre, "genre")
        .when(has_category, "category")
    )
    return totals_df.select(grain.otherwise("all").alias("grain"), "*")


def platform_totals(playtime_df: DataFrame) -> DataFrame:
    """Aggregate minutes and players per game and platform. Deck and offline play overlap the three OS counters."""

    def get_latest_minutes(platform: str) -> Column:
        minutes = F.when(F.col(platform) >= 0, F.col(platform))
        return F.coalesce(latest_value("played_at", minutes), F.lit(0)).alias(platform)

    def aggregate_platform(platform: str) -> Column:
        players = F.count_if(F.col(platform) > 0)
        return F.struct(
            F.lit(platform).alias("platform"),
            F.sum(platform).alias("minutes"),
            players.alias("players"),
        )

    readings_df = parse_playtime_readings(
        playtime_df,
        *[integer(column).alias(name) for name, column in PLATFORM_COUNTERS.items()]
    )
    holdings_df = readings_df.groupBy(*HOLDING_KEY).agg(
        *map(get_latest_minutes, PLATFORM_COUNTERS)
    )
    games_df = holdings_df.groupBy("appid").agg(
        F.array(*map(aggregate_platform, PLATFORM_COUNTERS)).alias("platforms"),
        (F.sum("windows") + F.sum("mac") + F.sum("linux")).alias("on_systems"),
    )
    platforms_df = games_df.select("appid", "on_systems", F.inline("platforms"))
    return platforms_df.withColumn("share", F.try_divide("minutes", "on_systems")).drop(
        "on_systems"
    )


def attach_rates(playtime_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Compute the attach rate per game and DLC, with counts of accounts owning the game, both, or only the DLC."""
    owned_df = materialize(get_owned_games(playtime_df))
    owner_counts_df = owned_df.groupBy("appid").count()
    dlc_df = current_documents(details_df).select(
        "appid", F.explode(distinct_integers("dlc")).alias("dlc_appid")
    )
    pairs_df = join_lookup(
        dlc_df.filter("appid != dlc_appid"),
        owner_counts_df.toDF("appid", "base_owners"),
        "appid",
    )
    pairs_df = materialize(
        join_lookup(
            pairs_df, owner_counts_df.toDF("dlc_appid", "dlc_owners"), "dlc_appid"
        ).fillna(0)
    )

    # Drive the join from the side with fewer owners, which limits fan-out for popular games with many DLCs.
    dlc_is_smaller_side = F.col("dlc_owners") <= F.col("base_owners")
    join_keys_df = pairs_df.select(
        "appid",
        "dlc_appid",
        F.when(dlc_is_smaller_side, F.col("dlc_appid"))
        .otherwise(F.col("appid"))
        .alias("rarer"),
        F.when(dlc_is_smaller_side, F.col("appid"))
        .otherwise(F.col("dlc_appid"))
        .alias("other"),
    )
    candidates_df = join_lookup(
        owned_df.toDF("account_id", "rarer"), join_keys_df, "rarer", "inner"
    )
    owns_both_df = candidates_df.join(
        owned_df.toDF("account_id", "other"), ["account_id", "other"], "left_semi"
    )
    overlap_counts_df = owns_both_df.groupBy("appid", "dlc_appid").agg(
        F.count("*").alias("both_owners")
    )
    return (
        pairs_df.join(overlap_counts_df, ["appid", "dlc_appid"], "left")
        .fillna(0)
        .select(
            "appid",
            "dlc_appid",
            "base_owners",
            "both_owners",
            (F.col("dlc_owners") - F.col("both_owners")).alias("orphan_owners"),
            F.try_divide("both_owners", "base_owners").alias("attach_rate"),
        )
    )


def genre_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdings, accounts and minutes by genre, by category, by both and overall.

    A game has many labels, so coarser grains cannot be summed from finer ones. Returns one row per group, with
    ``grain`` identifying the aggregation level. Each holding is counted once per group.
    """
    dataset = Dataset(spark, data_dir)
    return label_totals(dataset.playtime, dataset.details)


def platform_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each game's playtime by platform.

    Returns five rows per game, with minutes, players and share of playtime. The shares of ``windows``, ``mac`` and
    ``linux`` sum to 1; ``deck`` and ``offline`` overlap them.
    """
    return platform_totals(repartition_for_parsing(Dataset(spark, data_dir).playtime))


def dlc_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each DLC's attach rate among the owners of its base game.

    Returns one row per game and DLC with the number of accounts that own the game, both, or only the DLC, and the
    share of base game owners who own both.
    """
    dataset = Dataset(spark, data_dir)
    return attach_rates(dataset.playtime, dataset.details)
