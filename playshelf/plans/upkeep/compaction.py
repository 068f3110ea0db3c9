"""Compact the bronze tables by removing duplicates left by ingestion."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import json_text
from playshelf.functions.scalars import integer
from playshelf.functions.times import utc_date
from playshelf.operators import running
from playshelf.operators.ranking import first_per_key, latest_per_key
from playshelf.plans.entities import VERSION_ORDER
from playshelf.plans.loading.ingest import RECORD_KEY, has_full_key
from playshelf.sources.batches import BatchFolder
from playshelf.sources.dataset import Dataset
from playshelf.sources.folders import Folder
from playshelf.sources.schemas import BRONZE_PLAYTIME
from playshelf.sources.scratch import materialize, resolve_output_folder


def deduplicate_playtime(playtime: DataFrame) -> DataFrame:
    """Keep the earliest ingested row per key, breaking ties by most minutes. Rows with incomplete keys are all kept."""
    order_by = ["ingested_at", integer("playtime_forever").desc_nulls_last()]
    return first_per_key(
        playtime.filter(has_full_key()), RECORD_KEY, order_by
    ).unionByName(playtime.filter(~has_full_key()))


def drop_unchanged_versions(details: DataFrame) -> DataFrame:
    """Deduplicate versions and drop those identical to the game's previous version.

    A game's latest version is always kept, to record when the page was last seen. Versions are compared
    by hash, so full documents are shuffled only once and without skew. Two feeds may use the same ID,
    so a version is identified by both its ID and its timestamp.
    """
    # Hash the raw JSON too, if ingestion stored it, to detect changes in fields outside the schema.
    raw_columns = [json_text.parse("document")] if "document" in details.columns else []
    digest = F.sha2(F.to_json(F.struct("success", "data", *raw_columns)), 256).alias(
        "digest"
    )
    digests = details.select(
        integer("data.store_appid").alias("appid"), *VERSION_ORDER, digest
    )
    digests = materialize(digests.dropna(subset="appid").distinct())
    with_previous = running.with_preceding_aggregates(
        digests,
        ["appid"],
        VERSION_ORDER,
        running.minute("ingested_at"),
        before=running.last_non_null("digest"),
    )
    latest = latest_per_key(digests, ["appid"], VERSION_ORDER)
    unchanged = with_previous.filter("digest = before").join(
        latest, VERSION_ORDER, "left_anti"
    )
    deduplicated = first_per_key(details, VERSION_ORDER, ["version_id"])
    return deduplicated.join(unchanged, VERSION_ORDER, "left_anti").select(
        *details.columns
    )


def write_by_ingest_date(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` to a new subfolder, partitioned by ``ingest_date``, and read it back."""
    dated = df.withColumn("ingest_date", utc_date("ingested_at"))
    table = BatchFolder(folder, dated.schema)
    batch = uuid.uuid4().hex
    with table.writing(batch) as target:
        # Rebalance to write one file per small partition and split large ones, such as the initial load.
        dated.hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(
            target.path
        )
    return folder.spark.read.schema(dated.schema).parquet(table.batches()[batch].path)


def reconcile(
    original: DataFrame, compacted: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return row counts before and after compaction, plus ``aggregates`` of the compacted rows, per ingest date."""
    before = original.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("rows_before")
    )
    after = compacted.groupBy("ingest_date").agg(
        F.count("*").alias("rows_after"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return before.join(after, "ingest_date", "left").fillna(0)


def compact_bronze_playtime(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of bronze playtime, deduplicated by account, game and last-played time.

    Keeps the earliest ingested row per key and all rows with incomplete keys. The copy is partitioned by ingest date,
    and the input is not modified. Returns one row per date with the row counts before and after compaction, and the
    total minutes remaining.
    """
    playtime = Dataset(spark, data_dir).with_undeclared_columns(
        "bronze_playtime", BRONZE_PLAYTIME
    )
    folder = resolve_output_folder(spark, out_dir) / "bronze" / "playtime_compacted"
    compacted = write_by_ingest_date(deduplicate_playtime(playtime), folder)
    return reconcile(
        playtime, compacted, minutes_after=F.sum(integer("playtime_forever"))
    )


def compact_bronze_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of bronze details with unchanged versions removed.

    Popular games are fetched far more often than their pages change. The copy is partitioned by ingest date, and
    the input is not modified. Returns one row per date with the row counts before and after compaction.
    """
    details = Dataset(spark, data_dir).as_stored("bronze_details")
    folder = resolve_output_folder(spark, out_dir) / "bronze" / "details_compacted"
    return reconcile(
        details, write_by_ingest_date(drop_unchanged_versions(details), folder)
    )
