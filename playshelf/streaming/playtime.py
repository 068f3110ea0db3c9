"""Running totals over the playtime stream, per account and per genre and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.times import epoch_date
from playshelf.operators.joins import join_lookup
from playshelf.plans.entities import (
    HOLDING_KEY,
    combine_readings,
    game_genres,
    is_played,
    get_play_readings,
    parse_playtime_readings,
)
from playshelf.plans.upkeep.merges import get_holdings_table
from playshelf.sources.batches import KeyedTable
from playshelf.sources.dataset import BATCH_BYTES, StreamingDataset, Dataset
from playshelf.sources.folders import Folder
from playshelf.sources.scratch import materialize, resolve_output_folder
from playshelf.streaming.feeds import process_available_batches, process_staged_batches

ACCOUNTS_SCHEMA = "account_id bigint, games bigint, played_games bigint, minutes bigint, top_appid bigint, top_share double"
GENRE_DAYS_SCHEMA = "play_date date, genre_id bigint, plays bigint, players bigint"
GENRE_DAY_KEY = ["play_date", "genre_id"]
PLAYS_SCHEMA = "account_id bigint, appid bigint, played_at bigint"
PLAYERS_SCHEMA = (
    "genre_day struct<play_date: date, genre_id: bigint>, account_id bigint"
)


def accounts_table(folder: Folder) -> KeyedTable:
    """Return the table of per-account totals."""
    return KeyedTable(folder / "accounts", ACCOUNTS_SCHEMA, ["account_id"])


def genre_days_table(folder: Folder) -> KeyedTable:
    """Return the table of play and player counts per genre and day."""
    return KeyedTable(folder / "genre_days", GENRE_DAYS_SCHEMA, GENRE_DAY_KEY)


def compute_account_totals(holdings: DataFrame) -> DataFrame:
    """Compute each account's game counts, total minutes, and most played game with its share of those minutes."""
    return holdings.groupBy("account_id").agg(
        F.count("*").alias("games"),
        F.count_if(is_played()).alias("played_games"),
        F.sum("minutes").alias("minutes"),
        F.max_by(
            "appid", F.when(is_played(), F.struct("minutes", -F.col("appid")))
        ).alias("top_appid"),
        F.try_divide(F.max("minutes"), F.sum("minutes")).alias("top_share"),
    )


def consume_account_playtime(playtime: DataFrame, folder: Folder) -> None:
    """Merge each batch into the holdings table, then recompute totals for the affected accounts.

    A reading can decrease a holding's minutes, so maintaining an account's top game requires all of its holdings.
    """
    holdings = get_holdings_table(folder)
    accounts = accounts_table(folder)

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        holdings.merge(batch_name, batch_df, combine_readings)
        # Materialize the accounts so the planner knows their size and can avoid shuffling holdings when they are few.
        affected_accounts = materialize(
            holdings.changes.read_batch(batch_name).select("account_id").distinct()
        )
        accounts.upsert(
            batch_name,
            compute_account_totals(holdings.read(matching=affected_accounts)),
        )

    process_staged_batches(parse_playtime_readings(playtime), folder, process_batch)


def _deduplicate_across_batches(
    seen_keys: KeyedTable, batch_name: str, batch_df: DataFrame
) -> DataFrame:
    """Record the batch's distinct keys in ``seen_keys`` and return those not seen in earlier batches."""
    seen_keys.upsert(
        batch_name,
        seen_keys.unseen(
            batch_df.select(*seen_keys.keys).distinct(), before=batch_name
        ),
    )
    return seen_keys.changes.read_batch(batch_name)


def consume_genre_plays(playtime: DataFrame, genres: DataFrame, folder: Folder) -> None:
    """Upsert counts for the genres and days affected by each batch, however late the data arrives.

    Previously seen plays and players are kept in bucketed tables rather than streaming state, so duplicates are
    dropped before the shuffle.
    """
    plays = KeyedTable(folder / "plays", PLAYS_SCHEMA, [*HOLDING_KEY, "played_at"])
    players = KeyedTable(
        folder / "players", PLAYERS_SCHEMA, ["genre_day", "account_id"]
    )
    genre_days = genre_days_table(folder)

    def explode_to_genre_days(frame: DataFrame) -> DataFrame:
        day = epoch_date("played_at").alias("play_date")
        genre = F.explode_outer("genre_ids").alias("genre_id")
        return join_lookup(frame, genres, "appid").select(day, genre, "account_id")

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        new_plays = explode_to_genre_days(
            _deduplicate_across_batches(plays, batch_name, batch_df)
        )
        # Wrap the key in a struct so that matching on the genre is null-safe.
        new_players = _deduplicate_across_batches(
            players,
            batch_name,
            new_plays.withColumn("genre_day", F.struct(*GENRE_DAY_KEY)),
        )
        partial_counts = (
            genre_days.read(before=batch_name)
            .withColumn("is_new", F.lit(False))
            .union(new_plays.select(*GENRE_DAY_KEY, F.lit(1), F.lit(0), F.lit(True)))
            .union(new_players.select("genre_day.*", F.lit(0), F.lit(1), F.lit(True)))
        )
        totals = partial_counts.groupBy(*GENRE_DAY_KEY).agg(
            F.sum("plays").alias("plays"),
            F.sum("players").alias("players"),
            F.bool_or("is_new").alias("is_touched"),
        )
        genre_days.upsert(batch_name, totals.filter("is_touched").drop("is_touched"))

    process_available_batches(get_play_readings(playtime), folder, process_batch)


def stream_account_playtime(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream playtime rows into a table of totals per account.

    Each run processes new bronze files and recomputes totals only for the accounts in them. Returns the
    table: games owned and played, minutes, and the most played game with its share.
    """
    folder = resolve_output_folder(spark, out_dir) / "streams" / "accounts"
    consume_account_playtime(
        StreamingDataset(spark, data_dir, batch_bytes).playtime, folder
    )
    return accounts_table(folder).read()


def stream_daily_genre_players(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream playtime rows into exact counts of plays and players per genre and day.

    A late play updates the counts for its event date, using the game's genres at processing time. Returns the
    table, with one row per day and genre.
    """
    folder = resolve_output_folder(spark, out_dir) / "streams" / "genres"
    genres = materialize(game_genres(Dataset(spark, data_dir).details))
    consume_genre_plays(
        StreamingDataset(spark, data_dir, batch_bytes).playtime, genres, folder
    )
    return genre_days_table(folder).read()
