"""Incremental ingestion of snapshot files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.times import utc_date
from playshelf.plans.loading.ingest import (
    RECORD_IDENTITY,
    RECORD_KEY,
    deduplicate_snapshot_records,
    has_full_key,
    get_identity_index,
)
from playshelf.plans.periods import collect_distinct_days
from playshelf.sources.batches import BATCH_COLUMN, BatchFolder
from playshelf.sources.dataset import BATCH_BYTES, StreamingDataset
from playshelf.sources.folders import Folder
from playshelf.sources.schemas import INGESTED_PLAYTIME
from playshelf.sources.scratch import materialize, resolve_output_folder
from playshelf.streaming.feeds import process_available_batches


def keyed_records_folder(folder: Folder) -> BatchFolder:
    """Return the target folder, which holds one record per account, game and play timestamp."""
    return BatchFolder(folder / "playtime", INGESTED_PLAYTIME)


def unkeyed_records_folder(folder: Folder) -> BatchFolder:
    """Return the side output for records missing their game or play timestamp."""
    return BatchFolder(folder / "playtime_unkeyed", INGESTED_PLAYTIME)


def consume_snapshots(files: DataFrame, folder: Folder) -> None:
    """Append each record key once, splitting each micro-batch into one output batch per file date, oldest first.

    Previously seen keys are kept in a bucketed table rather than streaming state, so duplicates are dropped before
    the shuffle and the target is never scanned.
    """
    seen_keys = get_identity_index(folder)

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        with folder.staging() as staging:
            new_records = seen_keys.unseen(
                deduplicate_snapshot_records(batch_df), before=batch_name
            )
            new_records = materialize(
                new_records.withColumn("ingested_at", F.current_timestamp()),
                staging / "rows",
            )
            daily_batch_names = [
                f"{batch_name}-{day}"
                for day in collect_distinct_days(new_records, "modified_at")
            ]
            partition_column = F.concat_ws(
                "-", F.lit(batch_name), utc_date("modified_at")
            ).alias(BATCH_COLUMN)
            for target, predicate in (
                (keyed_records_folder(folder), has_full_key()),
                (unkeyed_records_folder(folder), ~has_full_key()),
            ):
                records = new_records.filter(predicate).select(
                    *INGESTED_PLAYTIME.names, partition_column
                )
                with target.writing_each(daily_batch_names) as output_folder:
                    records.write.partitionBy(BATCH_COLUMN).parquet(output_folder.path)
            seen_keys.upsert(batch_name, new_records.select(*RECORD_IDENTITY))

    process_available_batches(files, folder, process_batch)


def stream_ingest_playtime(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream snapshot files into a table deduplicated by account, game and play timestamp.

    Each run processes all newly listed files, regardless of their timestamps, then stops. Records with an
    incomplete key go to a side output. Returns the table's keys, each with its source file and minutes played.
    """
    folder = resolve_output_folder(spark, out_dir) / "streams" / "snapshots"
    consume_snapshots(
        StreamingDataset(spark, data_dir, batch_bytes).snapshot_files, folder
    )
    return (
        keyed_records_folder(folder)
        .read()
        .select(*RECORD_KEY, "file_name", "playtime_forever")
    )
