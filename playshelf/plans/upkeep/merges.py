"""Maintain the current documents and current holdings tables with upserts.

Both merges aggregate by maximum and minimum, so they are idempotent and independent of batch order.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.scalars import integer
from playshelf.plans.entities import (
    HOLDING_KEY,
    VERSION_ORDER,
    combine_readings,
    parse_playtime_readings,
)
from playshelf.plans.periods import filter_by_month
from playshelf.sources import schemas
from playshelf.sources.batches import PROGRESS_FOLDER, KeyedTable
from playshelf.sources.dataset import Dataset
from playshelf.sources.folders import Folder
from playshelf.sources.progress import compute_monthly_fingerprints
from playshelf.sources.scratch import resolve_output_folder

DOCUMENTS_SCHEMA = schemas.add_fields(
    schemas.BRONZE_DETAILS, appid=schemas.ID, first_ingested_at=schemas.TIMESTAMP
)
HOLDINGS_SCHEMA = "account_id bigint, appid bigint, minutes bigint, played_at bigint, ingested_at timestamp"


def get_documents_table(folder: Folder) -> KeyedTable:
    """Return the table that stores each game's full current document."""
    return KeyedTable(folder / "current_documents", DOCUMENTS_SCHEMA, ["appid"])


def get_holdings_table(folder: Folder) -> KeyedTable:
    """Return the table that stores the latest minutes played per account and game."""
    return KeyedTable(folder / "current_holdings", HOLDINGS_SCHEMA, HOLDING_KEY)


def _combine_documents(rows: DataFrame, *more: Column) -> DataFrame:
    latest_document = F.max_by(
        F.struct(*schemas.BRONZE_DETAILS.names), F.struct(*VERSION_ORDER)
    ).alias("newest")
    games = rows.groupBy("appid").agg(
        latest_document, F.min("first_ingested_at").alias("first_ingested_at"), *more
    )
    return games.select("newest.*", "*").drop("newest")


def merge_documents(table: KeyedTable, batch: str, details: DataFrame) -> None:
    """Merge a batch of bronze document versions. A newer document fully replaces the existing one."""
    incoming = details.select(
        *schemas.BRONZE_DETAILS.names,
        integer("data.store_appid").alias("appid"),
        F.col("ingested_at").alias("first_ingested_at"),
    )
    table.merge(batch, incoming.dropna(subset="appid"), _combine_documents)


def merge_holdings(table: KeyedTable, batch: str, playtime: DataFrame) -> None:
    """Merge a batch of bronze playtime rows, keeping the most recent play regardless of arrival order."""
    table.merge(batch, parse_playtime_readings(playtime), combine_readings)


def _iter_monthly_batches(
    rows: DataFrame, source: Folder, table: KeyedTable
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each month's batch name and rows. The name changes whenever the month receives new rows."""
    for month, fingerprint in compute_monthly_fingerprints(
        source, "ingested_at", table.changes.folder / PROGRESS_FOLDER / "census"
    ).items():
        yield f"{month}-{fingerprint}", filter_by_month(rows, "ingested_at", month)


def merge_current_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each month's versions into a table with one full document per game.

    This saves readers from scanning every version. Replaying or reordering batches produces the same table.
    Returns one row per game with its current version and first ingestion time.
    """
    dataset = Dataset(spark, data_dir)
    table = get_documents_table(resolve_output_folder(spark, out_dir))
    for batch, rows in _iter_monthly_batches(
        dataset.details, dataset.location("bronze_details"), table
    ):
        merge_documents(table, batch, rows)
    return table.read().select(
        "appid", "version_id", "ingested_at", "data.name", "first_ingested_at"
    )


def merge_current_holdings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each month's playtime into a table with one row per account and game.

    A month is merged again only if it has new rows, and a late-arriving row cannot overwrite a more recent play.
    Returns every holding with its minutes, last-played time and first ingestion time.
    """
    dataset = Dataset(spark, data_dir)
    table = get_holdings_table(resolve_output_folder(spark, out_dir))
    for batch, rows in _iter_monthly_batches(
        dataset.playtime, dataset.location("bronze_playtime"), table
    ):
        merge_holdings(table, batch, rows)
    return table.read().select(
        *HOLDING_KEY,
        "minutes",
        F.timestamp_seconds("played_at").alias("last_played"),
        F.col("ingested_at").alias("first_ingested_at"),
    )
