"""Completeness checks for store documents, playtime updates and daily snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF
from playshelf.functions import json_text
from playshelf.functions.scalars import integer
from playshelf.functions.times import parse_date_prefix, start_of_day
from playshelf.operators.joins import join_lookup
from playshelf.plans.entities import current_documents, holdings
from playshelf.plans.loading.ingest import RECORD_KEY
from playshelf.plans.loading.snapshots import snapshot_records
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.landing import is_json_file


def find_missing_or_stale_documents(
    playtime: DataFrame, details: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return owned games whose document is missing or predates ``cutoff_date``, with owner count and total minutes."""
    games = (
        holdings(playtime)
        .groupBy("appid")
        .agg(F.count("*").alias("owners"), F.sum("minutes").alias("minutes"))
    )
    documents = current_documents(details).select(
        "appid", F.col("ingested_at").alias("document_at")
    )
    document_at = F.col("document_at")
    problem = F.when(document_at.isNull(), "missing").when(
        document_at < start_of_day(cutoff_date), "stale"
    )
    flagged = games.join(documents, "appid", "left").withColumn("problem", problem)
    return flagged.dropna(subset="problem").select(
        "appid", "problem", "document_at", "owners", "minutes"
    )


def find_missed_updates(files: DataFrame, playtime: DataFrame) -> DataFrame:
    """Find keys that ingest skips as duplicates even though a snapshot has more minutes than bronze."""
    minutes = integer("playtime_forever")
    stored = playtime.groupBy(*RECORD_KEY).agg(F.max(minutes).alias("stored_minutes"))
    incoming = snapshot_records(files).select(
        *RECORD_KEY, "modified_at", minutes.alias("minutes")
    )
    updates = join_lookup(incoming, stored, RECORD_KEY, "inner").filter(
        F.col("minutes") > F.col("stored_minutes")
    )
    return updates.groupBy(*RECORD_KEY, "stored_minutes").agg(
        F.max("minutes").alias("seen_minutes"),
        (F.max("minutes") - F.col("stored_minutes")).alias("missed_minutes"),
        F.min("modified_at").alias("first_seen_at"),
    )


def find_missing_days(files: DataFrame) -> DataFrame:
    """Find date ranges in which an account has no valid snapshot, up to the latest run date across all accounts."""
    dated_files = files.withColumn("day", parse_date_prefix("file_name")).dropna(
        subset="day"
    )
    is_valid = is_json_file() & (
        F.size(json_text.elements(json_text.parse("content"))) > 0
    )
    distinct_files = dated_files.select(
        "account_id", "day", "file_name", is_valid.eqNullSafe(True).alias("good")
    ).distinct()
    days = distinct_files.groupBy("account_id", "day").agg(
        F.bool_or("good").alias("good"), F.count("*").alias("files")
    )

    # Each account now has at most one row per day. An interval runs from one valid snapshot day until the next.
    account_window = Window.partitionBy("account_id").orderBy("day")
    intervals = (
        days.withColumn(
            "good_day", F.max(F.when(F.col("good"), F.col("day"))).over(account_window)
        )
        .groupBy("account_id", "good_day")
        .agg(
            F.min("day").alias("day"),
            F.sum(F.when(F.col("good"), 0).otherwise(F.col("files"))).alias(
                "bad_files"
            ),
        )
        .withColumn("next_good_day", F.lead("day").over(account_window))
    )
    start = F.coalesce(F.date_add("good_day", 1), "day")
    end = F.coalesce(
        F.date_sub("next_good_day", 1), dated_files.agg(F.max("day")).scalar()
    )
    gaps = intervals.select(
        "account_id", start.alias("gap_start"), end.alias("gap_end"), "bad_files"
    )
    length = F.datediff("gap_end", "gap_start") + 1
    return gaps.filter(length > 0).select(
        "account_id", "gap_start", "gap_end", length.alias("gap_days"), "bad_files"
    )


def games_missing_details(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, max_age_days: int = 30
) -> DataFrame:
    """Report games without a fresh store document, and their impact on the marts.

    Returns one row per owned game whose document is ``missing`` or ``stale`` (older than ``max_age_days``), with its
    owner count and total minutes.
    """
    data = Dataset(spark, data_dir)
    return find_missing_or_stale_documents(
        data.playtime, data.details, as_of - timedelta(days=max_age_days)
    )


def ingest_missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report updates that ingest misses when minutes increase but the last-played timestamp is unchanged.

    Ingest treats these records as duplicates. Returns one row per affected key, with the stored and observed minutes
    and the timestamp of the first file that showed an increase.
    """
    data = Dataset(spark, data_dir)
    return find_missed_updates(
        repartition_for_parsing(data.snapshot_files), data.playtime
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each account's daily snapshots.

    A valid snapshot is expected daily from the account's first run to the latest run of any account. Returns one row
    per gap, with the number of invalid files received during it.
    """
    return find_missing_days(
        repartition_for_parsing(Dataset(spark, data_dir).snapshot_files)
    )
