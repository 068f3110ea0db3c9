"""Change data capture (CDC) from full library snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import json_text
from playshelf.functions.scalars import bind, integer
from playshelf.operators import running
from playshelf.operators.nested import with_non_null_column
from playshelf.plans.entities import find_hot_accounts
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.landing import filter_json_files


def _distinct_games(records: Column) -> Column:
    """Deduplicate a snapshot's games, keeping each one's maximum ``minutes``. Returns null for an empty snapshot."""

    def parse_record(record: Column) -> Column:
        return F.struct(
            integer(record["appid"]).alias("appid"),
            integer(record["playtime_forever"]).alias("minutes"),
        )

    def keep_last_per_appid(games: Column) -> Column:
        return F.filter(
            games,
            lambda game, index: ~game["appid"].eqNullSafe(
                F.get(games, index + 1)["appid"]
            ),
        )

    valid_games = F.filter(
        F.transform(records, parse_record), lambda game: game["appid"].isNotNull()
    )
    return F.when(
        F.size(records) > 0, bind(F.sort_array(valid_games), keep_last_per_appid)
    )


def _with_previous_games(snapshots: DataFrame, hot: bool) -> DataFrame:
    minute_segment = (
        F.substring("file_name", 1, len("2025-06-19_03-02")) if hot else None
    )
    previous_games = running.last_non_null("games")
    return running.with_preceding_aggregates(
        snapshots.distinct(),
        ["account_id"],
        ["file_name"],
        minute_segment,
        before=previous_games,
    )


def _change_struct(appid: Column, old: Column, new: Column) -> Column:
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(new["minutes"] > old["minutes"], "played")
        .when(new["minutes"] < old["minutes"], "reset")
    )
    return F.struct(
        appid.alias("appid"),
        change_type.alias("change_type"),
        old["minutes"].alias("old_minutes"),
        new["minutes"].alias("new_minutes"),
    )


def snapshot_changes(files_df: DataFrame) -> DataFrame:
    """Return the games added, removed, played or reset in each snapshot since the account's previous snapshot.

    Each snapshot stays a single row until it is paired with the previous one, which avoids shuffling a row per game.
    """
    games = bind(json_text.array_records("content"), _distinct_games)
    snapshots_df = with_non_null_column(
        repartition_for_parsing(filter_json_files(files_df)), "games", games
    ).select("account_id", "file_name", "games")
    pairs_df = find_hot_accounts(files_df).apply(_with_previous_games, snapshots_df)
    old_games, new_games = (
        F.map_from_arrays(f"{name}.appid", name) for name in ("before", "games")
    )
    diff_df = pairs_df.select(
        "account_id",
        "file_name",
        F.inline(F.map_values(F.map_zip_with(old_games, new_games, _change_struct))),
    )
    return diff_df.dropna(subset="change_type")


def library_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive library change events by diffing consecutive snapshots.

    Snapshots contain only state, and the bronze layer does not record deletes. Returns one row per snapshot and game
    that was ``added``, ``removed``, ``played`` or ``reset``, with its old and new minutes.
    """
    return snapshot_changes(Dataset(spark, data_dir).snapshot_files)
