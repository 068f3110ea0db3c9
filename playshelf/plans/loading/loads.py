"""Scheduled load jobs that land API responses and then ingest the landed files.

Landing and ingestion each record a run under the same name. Ingestion processes every landed run that is
missing from bronze, so a load interrupted between the two steps is completed by the next one.
"""

from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.times import utc_date
from playshelf.operators.joins import join_lookup
from playshelf.operators.ranking import latest_per_key
from playshelf.plans.loading.documents import bronze_documents, land_documents
from playshelf.plans.loading.ingest import get_new_playtime_rows, bootstrap_from_history
from playshelf.plans.loading.snapshots import get_games_to_fetch, land_snapshots
from playshelf.plans.periods import filter_by_day
from playshelf.sources.batches import BATCH_COLUMN
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse
from playshelf.sources.schemas import GAME_ID
from playshelf.sources.scratch import materialize


def load_playtime(lake: Lakehouse, responses: DataFrame) -> None:
    """Land and ingest unprocessed owned-games responses, including late-arriving ones.

    Each day is a separate run, and runs are published in order. All runs are computed together, so
    backfilling a month takes one pass instead of thirty.
    """
    land_snapshots(lake, responses)
    if pending_runs := lake.snapshots.runs_missing_from(lake.playtime):
        new_rows = get_new_playtime_rows(
            lake.snapshots.files_of(*pending_runs), lake.playtime, BATCH_COLUMN
        )
        with lake.playtime.writing_each(pending_runs) as target:
            new_rows.write.partitionBy(BATCH_COLUMN).parquet(
                target.path, compression="snappy"
            )


def load_documents(
    lake: Lakehouse, responses: DataFrame, id_field: str = GAME_ID
) -> None:
    """Land the current document for each requested game and append those missing from bronze.

    ``reply_id`` is used as the version ID. New versions are timestamped after all stored ones, even with clock skew.
    """
    land_documents(lake, responses, id_field)
    for run in lake.documents.runs_missing_from(lake.details):
        max_ingested_micros = (
            lake.details.read().agg(F.max(F.unix_micros("ingested_at"))).scalar()
        )
        ingested_at = F.greatest(
            F.current_timestamp(), F.timestamp_micros(max_ingested_micros + 1)
        )
        versions = bronze_documents(
            lake.documents.files_of(run), F.col("reply_id"), ingested_at, id_field
        )
        lake.details.append(run, versions)


def build_playtime_load_report(lake: Lakehouse) -> DataFrame:
    """Report daily counts of responses received, snapshots landed and rows appended, using batch metadata."""
    responses = lake.snapshots.replies.taken("fetched_at timestamp")
    response_counts = responses.groupBy(utc_date("fetched_at").alias("run_date")).agg(
        F.count("*").alias("replies")
    )
    files_by_day = lake.snapshots.manifest().groupBy(
        utc_date("modified_at").alias("run_date")
    )
    landed_counts = files_by_day.agg(
        F.count("*").alias("snapshots"), F.sum("records").alias("records")
    )

    sizes = lake.playtime.sizes()
    day_by_batch = lake.snapshots.replies.runs()
    batches = lake.spark.createDataFrame(
        pa.table(
            {
                "day": [*map(day_by_batch.get, sizes)],
                "rows": [*sizes.values()],
                "total": [*accumulate(sizes.values())],
            }
        ),
        "day string, rows bigint, total bigint",
    )
    batches_by_day = batches.groupBy(F.col("day").cast("date").alias("run_date"))
    ingested_counts = batches_by_day.agg(
        F.sum("rows").alias("appended"), F.max("total").alias("target_rows")
    )
    return (
        response_counts.join(landed_counts, "run_date", "left")
        .join(ingested_counts, "run_date")
        .fillna(0)
    )


def classify_fetch_outcomes(
    requested_games: DataFrame, responses: DataFrame, versions: DataFrame
) -> DataFrame:
    """Classify each requested game's fetch outcome as ``loaded``, ``unavailable``, ``failed`` or ``no_reply``."""
    response_flags = (
        responses.select("appid").distinct().withColumn("answered", F.lit(True))
    )
    documents = latest_per_key(
        versions, ["file_name"], ["modified_at", "version_id"]
    ).select(
        F.regexp_replace("file_name", r"\.json\z", "").alias("appid"),
        F.col("success").eqNullSafe("true").alias("has_page"),
        "name",
    )
    outcome = (
        F.when(F.col("has_page"), "loaded")
        .when(~F.col("has_page"), "unavailable")
        .when(F.col("answered"), "failed")
        .otherwise("no_reply")
    )
    games = requested_games.join(response_flags, "appid", "left").join(
        documents, "appid", "left"
    )
    return games.select("appid", "accounts", outcome.alias("outcome"), "name")


def _list_all_snapshots(data: Dataset, lake: Lakehouse) -> DataFrame:
    """Union the dataset's snapshot files with each account's latest snapshot landed by the daily load."""
    if not lake.snapshots.runs.batches():
        return data.snapshot_files
    latest_snapshots = latest_per_key(
        lake.snapshots.manifest(), ["account_id"], ["modified_at", "file_name"]
    )
    landed_files = lake.snapshots.files(latest_snapshots).drop("reply_id")
    return (
        landed_files.unionByName(data.snapshot_files)
        if data.has("snapshot_files")
        else landed_files
    )


def daily_playtime_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land and ingest one day's owned-games responses. Schedule this job daily.

    Without ``run_date``, all days with responses are backfilled. Each response is processed once, so the job is safe
    to rerun after a failure or to pick up late arrivals. Returns one row per day with counts of responses received,
    snapshots landed, snapshot records, rows appended and total bronze rows after the day's last run.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, out_dir)
    responses = filter_by_day(data.library_replies, "fetched_at", run_date)
    bootstrap_from_history(lake.playtime, data, "bronze_playtime")
    load_playtime(lake, responses)
    return build_playtime_load_report(lake)


def triggered_details_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    id_field: str = GAME_ID,
) -> DataFrame:
    """Land and ingest documents for currently owned games. Run this job after new snapshots arrive.

    Each game is loaded once regardless of how many accounts own it, and responses for other games are ignored. Returns
    one row per requested game with its account count and outcome: ``loaded``, ``unavailable`` (no store page),
    ``failed`` (no valid response) or ``no_reply``. ``id_field`` is the documents' game ID field.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, out_dir)
    owned_games = get_games_to_fetch(_list_all_snapshots(data, lake))
    requested_games = materialize(
        owned_games.groupBy("appid").agg(
            F.count_distinct("account_id").alias("accounts")
        )
    )
    responses = data.detail_replies
    load_documents(
        lake, join_lookup(responses, requested_games, "appid", "left_semi"), id_field
    )
    versions = lake.details.read().select(
        "file_name", "modified_at", "version_id", "success", "data.name"
    )
    return classify_fetch_outcomes(requested_games, responses, versions)
