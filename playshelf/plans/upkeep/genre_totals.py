"""Maintain genre totals incrementally, without reprocessing earlier batches.

Each batch's holding deltas are added to a table of per-game totals. Genre totals are aggregated from that small
table, so a game can change genres without its holdings being rescanned.
"""

import hashlib
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.lists import distinct_integers
from playshelf.plans.entities import (
    HOLDING_KEY,
    VERSION_ORDER,
    combine_readings,
    latest_minutes,
    parse_playtime_readings,
    has_play_activity,
    get_document_versions,
)
from playshelf.plans.periods import filter_by_month
from playshelf.plans.upkeep.merges import HOLDINGS_SCHEMA
from playshelf.sources.batches import BATCH_COLUMN, BatchFolder, KeyedTable
from playshelf.sources.dataset import Dataset
from playshelf.sources.folders import Folder
from playshelf.sources.progress import compute_monthly_fingerprints
from playshelf.sources.scratch import resolve_output_folder

GAMES_SCHEMA = (
    "appid bigint, holdings bigint, minutes bigint, "
    "document struct<ingested_at: timestamp, version_id: bigint, genre_ids: array<bigint>>"
)
TOTALS_SCHEMA = "batch_month date, genre_id bigint, holdings bigint, minutes bigint"
MEASURES = ["holdings", "minutes"]


def _combine_holdings(rows: DataFrame, *more: Column) -> DataFrame:
    """Merge holdings and compute the batch's deltas in one pass, to avoid reading the large table twice."""
    minutes_delta = latest_minutes(has_play_activity()) - latest_minutes(
        has_play_activity() & F.col("stored")
    )
    return combine_readings(
        rows, (~F.bool_or("stored")).alias("is_new"), minutes_delta.alias("gain"), *more
    )


def _combine_games(rows: DataFrame) -> DataFrame:
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES]
    return rows.groupBy("appid").agg(*sums, F.max("document").alias("document"))


def _sum_by_genre(games: DataFrame, month: date) -> DataFrame:
    owned_games = games.filter("holdings > 0").withColumn(
        "genre_id", F.explode_outer("document.genre_ids")
    )
    genre_totals = owned_games.groupBy("genre_id").agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )
    return genre_totals.select(F.lit(month).alias("batch_month"), "*")


class GenreTotals:
    """Genre totals stored after each batch, with the holdings and per-game tables they are derived from.

    The state consists of the batches in ``lineage``: those this instance has applied or found already committed.
    Any other stored batches are ignored.
    """

    def __init__(self, folder: Folder):
        self.lineage: list[str] = []
        schema = f"{HOLDINGS_SCHEMA}, is_new boolean, gain bigint"
        self.holdings = KeyedTable(
            folder / "holdings", schema, HOLDING_KEY, lineage=self.lineage
        )
        self.games = BatchFolder(folder / "games", GAMES_SCHEMA)
        self.totals = BatchFolder(folder / "totals", TOTALS_SCHEMA)

    def apply(
        self, month: date, fingerprint: str, playtime: DataFrame, details: DataFrame
    ) -> None:
        """Apply the next month of playtime and details. Each of the three writes is skipped if already committed.

        The batch name is derived from the month's fingerprint and the previous batch name. A month with new rows is
        therefore recomputed from the preceding state, as are all later months.
        """
        previous = self.lineage[-1:]
        batch = f"{month}-{hashlib.sha256(' '.join([*previous, fingerprint]).encode()).hexdigest()[:16]}"
        self.lineage.append(batch)
        self.holdings.merge(batch, parse_playtime_readings(playtime), _combine_holdings)
        changes = self._game_changes(batch, details)
        self.games.append(
            batch,
            _combine_games(
                changes.unionByName(
                    self.games.read_batches(previous).drop(BATCH_COLUMN)
                )
            ),
        )
        self.totals.append(batch, _sum_by_genre(self.games.read_batch(batch), month))

    def _game_changes(self, batch: str, details: DataFrame) -> DataFrame:
        changes_by_game = self.holdings.changes.read_batch(batch).groupBy("appid")
        deltas = changes_by_game.agg(
            F.count_if("is_new").alias("holdings"), F.sum("gain").alias("minutes")
        )
        document = F.struct(
            *VERSION_ORDER, distinct_integers("genres.id").alias("genre_ids")
        )
        document_updates = get_document_versions(details).select(
            "appid", document.alias("document")
        )
        return deltas.unionByName(document_updates, allowMissingColumns=True)


def maintain_genre_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each genre's holdings and minutes, one month at a time.

    When a new document changes a game's genres, the game's entire total is reassigned. Late-arriving rows cause their
    month and all later months to be reprocessed. Returns one row per month and genre, matching a full rebuild at that
    month's end.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir) / "genre_totals"
    state = GenreTotals(folder)
    tables = {"bronze_playtime": dataset.playtime, "bronze_details": dataset.details}
    table_fingerprints = [
        compute_monthly_fingerprints(
            dataset.location(name), "ingested_at", folder / "census" / name
        )
        for name in tables
    ]
    for month in sorted(set().union(*table_fingerprints)):
        fingerprint = "/".join(
            by_month.get(month, "") for by_month in table_fingerprints
        )
        state.apply(
            month,
            fingerprint,
            *[
                filter_by_month(table, "ingested_at", month)
                for table in tables.values()
            ],
        )
    return state.totals.read_batches(state.lineage).drop(BATCH_COLUMN)
