"""Daily pipeline from the landing folders to the marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.scalars import hundredths
from playshelf.functions.times import today
from playshelf.operators.joins import join_lookup
from playshelf.plans.entities import HOLDING_KEY
from playshelf.plans.loading.ingest import (
    get_file_ledger,
    ingest_document_files,
    ingest_snapshot_files,
)
from playshelf.plans.loading.registration import register_bronze
from playshelf.plans.marts import gold
from playshelf.plans.marts.refresh import rebuild_marts
from playshelf.plans.periods import collect_distinct_days, filter_through_day
from playshelf.session import run_concurrently
from playshelf.sources import schemas
from playshelf.sources.batches import BATCH_COLUMN, BatchFolder
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse
from playshelf.sources.landing import list_loose_snapshots

SUMMARY_SCHEMA = "run_date date, account_id bigint, played_games bigint, hours double, idle_days int, played_brl double"


def build_play_summary(lake: Lakehouse, run_date: date) -> DataFrame:
    """Summarize the gold marts per account with playtime: games played, hours, days since last play and total price."""
    games = lake.read(gold.PLAYTIME).groupBy(*HOLDING_KEY)
    games = games.agg(
        F.sum(hundredths("playtime_forever")).alias("time"),
        F.min("time_without_play").alias("idle"),
    )
    games_by_account = join_lookup(
        games, lake.read(gold.PRICES).select("appid", "price_brl"), "appid"
    ).groupBy("account_id")
    return games_by_account.agg(
        F.count("*").alias("played_games"),
        (F.sum("time") / 100).alias("hours"),
        F.min("idle").alias("idle_days"),
        F.coalesce(F.sum(hundredths("price_brl")) / 100, F.lit(0.0)).alias(
            "played_brl"
        ),
    ).select(F.lit(run_date).alias("run_date"), "*")


class DailyPipeline:
    """Ingests landed snapshots and documents, refreshes the marts and stores a summary of each run."""

    def __init__(
        self,
        lake: Lakehouse,
        snapshots: DataFrame,
        documents: DataFrame,
        quotes: DataFrame,
        id_field: str,
    ):
        self.lake = lake
        self.snapshots = snapshots
        self.documents = documents
        self.quotes = quotes
        self.id_field = id_field
        self.summaries = BatchFolder(
            lake.root / "gold" / "run_summaries", SUMMARY_SCHEMA
        )

    def _finished(self) -> dict[str, str]:
        """Map each completed day to its latest summary batch."""
        return {batch.partition("_")[0]: batch for batch in self.summaries.batches()}

    def open_days(self, end_date: date) -> list[date]:
        """Return the days to process through ``end_date``: the last started day and any later days with files.

        The last started day is included because it may be incomplete or have late-arriving files.
        """
        started_days = [*self._finished()]
        for bronze in (self.lake.playtime, self.lake.details):
            started_days += [
                run
                for run in get_file_ledger(bronze).runs().values()
                if run[:1].isdigit()
            ]
        last_started = [date.fromisoformat(max(started_days))] if started_days else []
        modified_times = self.snapshots.select("modified_at").union(
            self.documents.select("modified_at")
        )
        candidate_days = {
            *last_started,
            *collect_distinct_days(modified_times, "modified_at"),
        }
        return sorted(
            day
            for day in candidate_days
            if max(last_started, default=day) <= day <= end_date
        )

    def run(self, day: date) -> None:
        """Ingest new files through the end of ``day`` and refresh the marts unless they are already up to date."""
        lake = self.lake
        snapshots, documents = (
            filter_through_day(files, "modified_at", day)
            for files in (self.snapshots, self.documents)
        )
        ingest_jobs = [
            lambda: ingest_snapshot_files(snapshots, lake.playtime, str(day)),
            lambda: ingest_document_files(
                documents, lake.details, self.id_field, str(day)
            ),
        ]
        run_concurrently(lake.spark, lambda ingest: ingest(), ingest_jobs)
        batch = f"{day}_{len(lake.playtime.batches())}_{len(lake.details.batches())}"
        if not self.summaries.has(batch):
            playtime, _ = register_bronze(
                lake, lake.playtime.folder, lake.details.folder
            )
            # Order versions by file modification time and name so a late upload cannot supersede a newer document.
            details = lake.details.read().select(
                F.col("modified_at").alias("ingested_at"),
                F.col("file_name").alias("version_id"),
                "data",
            )
            rebuild_marts(
                lake,
                playtime,
                details,
                filter_through_day(self.quotes, "fetched_at", day),
                day,
            )
            self.summaries.append(batch, build_play_summary(lake, day))

    def history(self) -> DataFrame:
        """Return the latest summary for every completed day."""
        return self.summaries.read_batches(self._finished().values()).drop(BATCH_COLUMN)


def inbound_to_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    account_id: int | None = None,
    id_field: str = schemas.GAME_ID,
) -> DataFrame:
    """Ingest landed files and refresh the marts using each run's date and exchange rates. Schedule this job daily.

    Days with files are processed in order through ``run_date`` (default: today). Late-arriving files are included in
    the latest run, and earlier days are not reprocessed. Returns one row per run and account with playtime: games
    played, their total hours and price in BRL, and days since the last play.

    ``data_dir`` contains either file listings or the raw files in ``playtime/<account>/`` and ``details/``.
    If ``account_id`` is set, all snapshots in ``playtime/`` are assigned to that account. ``id_field`` is the
    documents' game ID field. Without a ``rate_quotes`` table, all exchange rates default to 1.
    """
    data = Dataset(spark, data_dir)
    has_raw_files = data.is_loose("snapshot_files")
    snapshots = (
        list_loose_snapshots(data.location("snapshot_files"), account_id)
        if has_raw_files
        else data.snapshot_files
    )
    quotes = (
        data.rate_quotes
        if data.has("rate_quotes")
        else spark.createDataFrame([], schemas.RATE_QUOTES)
    )
    pipeline = DailyPipeline(
        Lakehouse.at(spark, out_dir), snapshots, data.detail_files, quotes, id_field
    )
    for day in pipeline.open_days(run_date or today()):
        pipeline.run(day)
    return pipeline.history()
