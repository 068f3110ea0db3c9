"""List the landed snapshots that are safe to expire. Nothing is deleted."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF
from playshelf.functions import json_text
from playshelf.functions.times import start_of_day
from playshelf.operators.joins import join_lookup
from playshelf.operators.ranking import latest_per_key
from playshelf.plans.loading.ingest import RECORD_KEY, get_file_ledger, has_full_key
from playshelf.plans.loading.snapshots import snapshot_records
from playshelf.sources.batches import BatchFolder
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.landing import (
    get_file_identity_columns,
    is_json_file,
    filter_json_files,
)
from playshelf.sources.schemas import BRONZE_PLAYTIME


def _count_pending_records(files: DataFrame, bronze: BatchFolder) -> DataFrame:
    """Count the records that each unprocessed file would add to bronze if ingested on its own."""
    file_key = get_file_identity_columns(files)
    unprocessed = files.join(
        get_file_ledger(bronze).taken(files.select(*file_key).schema),
        file_key,
        "left_anti",
    )
    existing_keys = bronze.read().select(*RECORD_KEY).distinct()
    pending = join_lookup(
        snapshot_records(repartition_for_parsing(unprocessed)),
        existing_keys,
        RECORD_KEY,
        "left_anti",
    )
    dedup_key = F.struct(
        "appid", "rtime_last_played", F.when(~has_full_key(), F.col("position"))
    )
    return pending.groupBy(*file_key).agg(
        F.count_distinct(dedup_key).alias("pending_records")
    )


def plan_expiry_actions(
    files: DataFrame, bronze: BatchFolder, keep_from: date
) -> DataFrame:
    """Return each file's count of records pending ingestion and its retention action."""
    file_key = get_file_identity_columns(files)
    is_readable = (
        is_json_file() & json_text.elements(json_text.parse("content")).isNotNull()
    )
    listing = (
        repartition_for_parsing(files)
        .select(*file_key, is_readable.alias("is_readable"))
        .distinct()
    )
    latest = latest_per_key(
        filter_json_files(files).select(*file_key),
        ["account_id"],
        ["modified_at", "file_name"],
    )
    file_status = listing.join(
        latest.withColumn("is_newest", F.lit(True)), file_key, "left"
    )
    file_status = file_status.join(
        _count_pending_records(files, bronze), file_key, "left"
    ).fillna(0, "pending_records")
    action = (
        F.when(F.col("modified_at") >= start_of_day(keep_from), "keep")
        .when(F.col("pending_records") > 0, "ingest_first")
        .when(F.col("is_newest"), "keep_newest")
        .when(~F.col("is_readable"), "inspect")
        .otherwise("expire")
    )
    return file_status.select(*file_key, "pending_records", action.alias("action"))


def landing_expiry_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    keep_days: int = 1,
    bronze_dir: str | None = None,
) -> DataFrame:
    """Determine which landed snapshots are safe to delete.

    Deleting by age alone would lose playtime that was never ingested. A file is marked ``expire`` only if it is in the
    ingest ledger or all its record keys exist in bronze. The other actions are ``keep`` for recent files,
    ``ingest_first`` for files with pending records, ``keep_newest`` for an account's latest snapshot, which lists the
    games it owns, and ``inspect`` for unreadable files. Bronze is read from ``bronze_dir`` (e.g. the ingest output
    folder), which defaults to ``data_dir``.
    """
    bronze = BatchFolder(
        Dataset(spark, bronze_dir or data_dir).location("bronze_playtime"),
        BRONZE_PLAYTIME,
    )
    return plan_expiry_actions(
        Dataset(spark, data_dir).snapshot_files,
        bronze,
        as_of - timedelta(days=keep_days),
    )
