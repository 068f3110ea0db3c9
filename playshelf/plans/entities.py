"""Core entities derived from bronze and shared by all jobs: holdings, plays and current documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.lists import distinct_integers
from playshelf.functions.scalars import integer, latest_value
from playshelf.functions.times import WEEK_SECONDS
from playshelf.operators import running
from playshelf.operators.joins import join_lookup
from playshelf.operators.ranking import latest_per_key
from playshelf.operators.skew import HotKeys

HOLDING_KEY = ["account_id", "appid"]
VERSION_ORDER = ["ingested_at", "version_id"]


def find_hot_accounts(df: DataFrame) -> HotKeys:
    """Find skewed accounts that have too many rows for a single task."""
    return HotKeys(df, "account_id")


def parse_playtime_readings(playtime: DataFrame, *more: Column) -> DataFrame:
    """Cast bronze playtime to typed columns and drop rows without an ``appid``. ``played_at`` is in epoch seconds."""
    return playtime.select(
        "account_id",
        integer("appid").alias("appid"),
        integer("playtime_forever").alias("minutes"),
        integer("rtime_last_played").alias("played_at"),
        "ingested_at",
        *more,
    ).filter(F.col("appid").isNotNull())


def get_owned_games(playtime: DataFrame) -> DataFrame:
    """Return the distinct account and game pairs, including unplayed games."""
    return parse_playtime_readings(playtime).select(*HOLDING_KEY).distinct()


def has_play_activity() -> Column:
    """Check whether a reading has positive minutes and a play timestamp. The result is never null."""
    return (F.col("minutes") > 0).eqNullSafe(True) & F.col("played_at").isNotNull()


def latest_minutes(condition: Column) -> Column:
    """Build an aggregate for the minutes of the most recently played reading that matches ``condition``.

    Ties are broken by the highest minutes. Defaults to 0 if no reading matches.
    """
    return F.coalesce(
        latest_value("played_at", F.when(condition, F.col("minutes"))), F.lit(0)
    )


def combine_readings(rows: DataFrame, *more: Column) -> DataFrame:
    """Aggregate readings to one row per account and game, with the latest play and earliest ingestion time.

    The output schema matches the input, so stored holdings can be merged with new readings the same way.
    """
    return rows.groupBy(*HOLDING_KEY).agg(
        latest_minutes(has_play_activity()).alias("minutes"),
        F.max(F.when(has_play_activity(), F.col("played_at"))).alias("played_at"),
        F.min("ingested_at").alias("ingested_at"),
        *more,
    )


def holdings(playtime: DataFrame) -> DataFrame:
    """Return one row per account and owned game. Unplayed holdings have 0 ``minutes`` and a null ``played_at``."""
    return combine_readings(parse_playtime_readings(playtime))


def is_played() -> Column:
    """Check whether a holding has been played."""
    return F.col("minutes") > 0


def get_play_readings(playtime: DataFrame) -> DataFrame:
    """Return readings with a positive play timestamp. The same play may appear in multiple readings."""
    return parse_playtime_readings(playtime).filter(F.col("played_at") > 0)


def deduplicate_plays(rows: DataFrame) -> DataFrame:
    """Deduplicate readings to one row per play, keeping the earliest ingestion time."""
    return rows.groupBy(*HOLDING_KEY, "played_at").agg(
        F.min("ingested_at").alias("ingested_at")
    )


def get_consecutive_readings(playtime: DataFrame) -> DataFrame:
    """Pair each holding's maximum ``minutes`` per play timestamp with the previous reading.

    The first reading of each holding is dropped because it has no predecessor.
    """

    def with_previous_reading(readings: DataFrame, is_hot: bool) -> DataFrame:
        counters = readings.groupBy(*HOLDING_KEY, "played_at").agg(
            F.max("minutes").alias("minutes")
        )
        # Each holding now has at most one row per second, which bounds the size of a weekly segment.
        segment = F.floor(F.col("played_at") / WEEK_SECONDS) if is_hot else None
        lag_aggs = {
            "minutes_before": running.last_non_null("minutes"),
            "played_before": running.last_non_null("played_at"),
        }
        return running.with_preceding_aggregates(
            counters, HOLDING_KEY, ["played_at"], segment, **lag_aggs
        )

    valid_readings = parse_playtime_readings(playtime).filter(
        (F.col("minutes") >= 0) & (F.col("played_at") >= 0)
    )
    return (
        find_hot_accounts(playtime)
        .apply(with_previous_reading, valid_readings)
        .dropna(subset="minutes_before")
    )


def get_document_versions(details: DataFrame) -> DataFrame:
    """Return bronze documents that have an ``appid``, with the ``data`` struct flattened into columns.

    Column pruning ensures that Spark reads only the fields used downstream.
    """
    flattened = details.select(
        integer("data.store_appid").alias("appid"),
        "version_id",
        "ingested_at",
        "data.*",
    )
    return flattened.filter(F.col("appid").isNotNull())


def current_documents(details: DataFrame) -> DataFrame:
    """Return the latest document for each game."""
    return latest_per_key(get_document_versions(details), ["appid"], VERSION_ORDER)


def deduplicate_versions(details: DataFrame) -> DataFrame:
    """Deduplicate documents by game and ingestion time, keeping the highest ``version_id``."""
    return latest_per_key(
        get_document_versions(details), ["appid", "ingested_at"], ["version_id"]
    )


def game_genres(details: DataFrame) -> DataFrame:
    """Return the current ``genre_ids`` for each game."""
    return current_documents(details).select(
        "appid", distinct_integers("genres.id").alias("genre_ids")
    )


def explode_by_genre(rows: DataFrame, details: DataFrame) -> DataFrame:
    """Explode each row by its game's current genres. ``genre_id`` is null for games without a genre."""
    with_genres = join_lookup(rows, game_genres(details), "appid")
    return with_genres.withColumn("genre_id", F.explode_outer("genre_ids")).drop(
        "genre_ids"
    )
