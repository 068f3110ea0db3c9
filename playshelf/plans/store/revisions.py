"""Detect changes between store document versions and prioritize documents for refresh."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF
from playshelf.functions import json_text
from playshelf.functions.scalars import integer
from playshelf.functions.times import days_since, utc_date
from playshelf.operators import running
from playshelf.operators.nested import struct_fields_as_strings
from playshelf.operators.ranking import latest_per_key
from playshelf.operators.totals import with_row_number
from playshelf.plans.entities import get_owned_games
from playshelf.sources.dataset import Dataset

# Smooth each game's observed change rate with a prior of one change in this many days.
PRIOR_DAYS = 30


def _changed_keys(current_col: str, previous_col: str) -> Column:
    """Return the keys whose values differ between two maps, or an empty array if either map is null."""
    equal_by_key = F.map_zip_with(
        current_col,
        previous_col,
        lambda _, current, previous: current.eqNullSafe(previous),
    )
    return F.coalesce(
        F.map_keys(F.map_filter(equal_by_key, lambda _, is_equal: ~is_equal)), F.array()
    )


def detect_revisions(details: DataFrame) -> DataFrame:
    """Return ``changed_fields`` since the previous version for each game and ingestion time; null for the first.

    Fields outside the schema are also compared when both versions have a raw ``document``. The comparison uses 64-bit
    hashes computed at scan time to avoid shuffling documents.
    """
    declared_fields = struct_fields_as_strings(details, "data")
    raw_fields = json_text.object_fields(
        json_text.value_at(json_text.parse("document"), "data")
    )
    hashes = F.struct(
        F.map_from_arrays(
            F.lit(list(declared_fields)),
            F.array(*map(F.xxhash64, declared_fields.values())),
        ).alias("declared"),
        F.transform_values(
            raw_fields, lambda _, value: F.xxhash64(F.to_json(value))
        ).alias("written"),
    )
    appid = integer("data.store_appid").alias("appid")
    hashed = details.select(appid, "ingested_at", "version_id", hashes.alias("hashes"))
    deduplicated = latest_per_key(
        hashed.dropna(subset="appid"), ["appid", "ingested_at"], ["version_id"]
    )
    with_previous = running.with_preceding_aggregates(
        deduplicated,
        ["appid"],
        ["ingested_at"],
        running.minute("ingested_at"),
        before=running.last_non_null("hashes"),
    )
    changed_keys = F.array_union(
        *[
            _changed_keys(f"hashes.{kind}", f"before.{kind}")
            for kind in ("declared", "written")
        ]
    )
    changed_fields = F.when(F.col("before").isNotNull(), F.sort_array(changed_keys))
    return with_previous.select(
        "appid", "ingested_at", "version_id", changed_fields.alias("changed_fields")
    )


def compute_fetch_priorities(
    playtime: DataFrame, details: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the probability that each owned game's document is missing or stale, and the expected owners affected.

    The probability is the game's historical daily change rate times the days since its latest version, capped at 1.
    """
    owner_counts = (
        get_owned_games(playtime).groupBy("appid").agg(F.count("*").alias("owners"))
    )
    ingestion_date = utc_date("ingested_at")
    change_stats = (
        detect_revisions(details)
        .groupBy("appid")
        .agg(
            F.max("ingested_at").alias("document_at"),
            (F.count_if(F.size("changed_fields") > 0) + 1).alias("changes"),
            (
                F.datediff(F.max(ingestion_date), F.min(ingestion_date)) + PRIOR_DAYS
            ).alias("days"),
        )
    )
    age_days = F.greatest(days_since("document_at", F.lit(as_of)), F.lit(0))
    stale_probability = F.least(F.col("changes") * age_days / F.col("days"), F.lit(1.0))
    return owner_counts.join(change_stats, "appid", "left").select(
        "appid",
        "owners",
        "document_at",
        stale_probability.alias("outdated_chance"),
        (stale_probability * F.col("owners")).alias("priority"),
    )


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions that changed a game's store document, with the names of the changed fields.

    Most versions duplicate the previous one, so this gives a compact change log for investigating changes in a mart.
    """
    return detect_revisions(Dataset(spark, data_dir).details_with_documents).filter(
        F.size("changed_fields") > 0
    )


def details_refresh_queue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, calls: int = 1000
) -> DataFrame:
    """Allocate a budget of store API calls to the games whose stale documents affect the most owners.

    Fetching every game daily is not feasible. Returns every game due for a refresh, ranked by ``place``, with the
    probability that its document is stale. ``within_budget`` flags the first ``calls`` games.
    """
    dataset = Dataset(spark, data_dir)
    due_games = compute_fetch_priorities(
        dataset.playtime, dataset.details_with_documents, as_of
    ).filter("priority > 0")
    queue = with_row_number(
        due_games.withColumn("delay", -F.col("priority")), ["delay", "appid"], "place"
    )
    return queue.select(
        "place", *due_games.columns, (F.col("place") <= calls).alias("within_budget")
    )
