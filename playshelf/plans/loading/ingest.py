"""Incremental ingestion of landed files into the append-only bronze folders."""

from collections.abc import Callable
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.times import end_of_day, utc_date
from playshelf.operators.ranking import first_per_key
from playshelf.plans.loading.documents import bronze_documents
from playshelf.plans.loading.snapshots import snapshot_records
from playshelf.plans.periods import filter_by_day
from playshelf.session import get_task_count
from playshelf.sources import schemas
from playshelf.sources.batches import (
    BATCH_COLUMN,
    PROGRESS_FOLDER,
    BatchFolder,
    KeyedTable,
)
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.folders import Folder
from playshelf.sources.lakehouse import Lakehouse
from playshelf.sources.landing import get_file_identity_columns, filter_json_files
from playshelf.sources.progress import Ledger

RECORD_KEY = ["account_id", "appid", "rtime_last_played"]
RECORD_IDENTITY = ["account_id", "identity"]
DOCUMENT_WRITE_KEY = ["file_name", "modified_at"]
HISTORY_BATCH = "history"


def has_full_key() -> Column:
    """Check whether a playtime record has both a game ID and a play timestamp."""
    return F.col("appid").isNotNull() & F.col("rtime_last_played").isNotNull()


def _encode_record_key() -> Column:
    """Encode the game ID and play timestamp as a string, length-prefixed to avoid collisions; null if either is null."""
    return F.concat(
        F.length("appid").cast("string"), F.lit(":"), "appid", "rtime_last_played"
    )


def deduplicate_snapshot_records(files: DataFrame) -> DataFrame:
    """Keep the earliest snapshot record per account and ``identity``.

    The identity is the record key, falling back to the file name and position when the key is incomplete.
    """
    fallback_key = F.concat(
        F.lit("@"), F.col("position").cast("string"), F.lit(":"), "file_name"
    )
    records = snapshot_records(repartition_for_parsing(files)).withColumn(
        "identity", F.coalesce(_encode_record_key(), fallback_key)
    )
    return first_per_key(
        records, RECORD_IDENTITY, ["modified_at", "file_name", "position"]
    )


def get_identity_index(folder: Folder) -> KeyedTable:
    """Return the persisted index of record identities. Checking a batch against it does not shuffle the index."""
    return KeyedTable(
        folder / "identities", "account_id bigint, identity string", RECORD_IDENTITY
    )


def _sync_key_index(bronze: BatchFolder) -> KeyedTable:
    """Upsert keys from unindexed bronze playtime batches into the key index and return the index."""
    index = get_identity_index(bronze.folder / PROGRESS_FOLDER)
    indexed_batches = index.changes.batches()
    if pending_batches := list(
        takewhile(
            lambda batch: batch not in indexed_batches, reversed(bronze.batches())
        )
    ):
        keyed_records = bronze.read_batches(pending_batches).filter(has_full_key())
        index.upsert(
            pending_batches[0],
            keyed_records.select(
                "account_id", _encode_record_key().alias("identity")
            ).distinct(),
        )
    return index


def get_new_playtime_rows(
    files: DataFrame, bronze: BatchFolder, *passthrough_cols: str
) -> DataFrame:
    """Return snapshot records not yet in ``bronze``, with the ``passthrough_cols`` of their source files.

    Each daily snapshot contains the full library, so only the first record of an unseen key is new. A
    record with an incomplete key never matches an existing row and is always treated as new.
    """
    new_records = (
        _sync_key_index(bronze)
        .unseen(deduplicate_snapshot_records(files))
        .withColumn("ingested_at", F.current_timestamp())
    )
    return new_records.select(*schemas.INGESTED_PLAYTIME.names, *passthrough_cols)


def bootstrap_from_history(bronze: BatchFolder, data: Dataset, table_name: str) -> None:
    """Seed ``bronze`` with the dataset's historical table, if present, as its first batch. It is copied only once."""
    if data.has(table_name) and data.location(table_name).uri != bronze.folder.uri:
        bronze.append(
            HISTORY_BATCH,
            repartition_for_parsing(data.location(table_name).read(bronze.schema)),
        )


def get_file_ledger(bronze: BatchFolder) -> Ledger:
    """Return the ledger of file names and modification times already ingested into a bronze table."""
    return Ledger(bronze, "files", "modified_at")


def _ingest(
    listing: DataFrame,
    file_keys: DataFrame,
    bronze: BatchFolder,
    run: Column,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the new or modified files in ``file_keys``, then append and return the resulting rows."""

    def write_batches(files: DataFrame, target: Folder) -> None:
        transform(files).withColumn(BATCH_COLUMN, run).write.partitionBy(
            BATCH_COLUMN
        ).parquet(target.path, compression="snappy")

    return bronze.read_batches(
        get_file_ledger(bronze).take(listing, file_keys, run, write_batches)
    ).drop(BATCH_COLUMN)


def _get_file_identities(listing: DataFrame) -> DataFrame:
    return (
        filter_json_files(listing)
        .select(*get_file_identity_columns(listing))
        .distinct()
    )


def ingest_snapshot_files(
    listing: DataFrame, bronze: BatchFolder, run: str = "all"
) -> DataFrame:
    """Append unseen records from new snapshot files in a single run and return them."""

    def extract_new_records(files: DataFrame) -> DataFrame:
        # New files are clustered in the listing, so repartition to avoid a few scan tasks doing all the parsing.
        return get_new_playtime_rows(
            files.repartition(get_task_count(files.sparkSession)), bronze
        )

    return _ingest(
        listing, _get_file_identities(listing), bronze, F.lit(run), extract_new_records
    )


def _ingest_documents(
    write_log: DataFrame,
    bronze: BatchFolder,
    run: Column,
    ingested_at: Column,
    id_field: str,
) -> DataFrame:
    def build_versions(files: DataFrame) -> DataFrame:
        deduplicated = first_per_key(
            repartition_for_parsing(files, *DOCUMENT_WRITE_KEY),
            DOCUMENT_WRITE_KEY,
            DOCUMENT_WRITE_KEY,
        )
        return bronze_documents(
            deduplicated, F.xxhash64(*DOCUMENT_WRITE_KEY), ingested_at, id_field
        )

    # Select each file's latest write per day from metadata alone to avoid reading superseded content.
    writes_by_day = filter_json_files(write_log).groupBy(
        "file_name", utc_date("modified_at")
    )
    latest_writes = writes_by_day.agg(F.max("modified_at").alias("modified_at")).select(
        *DOCUMENT_WRITE_KEY
    )
    return _ingest(write_log, latest_writes, bronze, run, build_versions)


def ingest_document_files(
    listing: DataFrame,
    bronze: BatchFolder,
    id_field: str = schemas.GAME_ID,
    run: str = "all",
) -> DataFrame:
    """Append a version for each new or modified document file in a single run and return the appended rows."""
    return _ingest_documents(
        listing, bronze, F.lit(run), F.current_timestamp(), id_field
    )


def ingest_document_writes(
    write_log: DataFrame, bronze: BatchFolder, id_field: str = schemas.GAME_ID
) -> DataFrame:
    """Replay a write log as end-of-day runs, ingesting the latest write of each file per day."""
    day = utc_date("modified_at").cast("string")
    return _ingest_documents(
        write_log, bronze, day, end_of_day("modified_at"), id_field
    )


def ingest_playtime(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest new snapshot files into bronze playtime.

    Each snapshot contains the full library, so records are deduplicated by account, game and play timestamp.
    The target is seeded from the dataset's existing bronze table, and undeclared fields are stored in
    ``extra_fields``. Returns the rows appended by this run, with their source file.
    """
    data = Dataset(spark, data_dir)
    bronze = Lakehouse.at(spark, out_dir).playtime
    listing = data.snapshot_files
    bootstrap_from_history(bronze, data, "bronze_playtime")
    return ingest_snapshot_files(listing, bronze).select(
        "account_id", "file_name", *schemas.RECORD_FIELDS
    )


def ingest_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    id_field: str = schemas.GAME_ID,
) -> DataFrame:
    """Append a version to bronze details for each document file written on a given day.

    Each day is a separate run that ingests that day's latest write of each file. Without ``run_date``, all pending
    days are backfilled. There is no change detection, so identical versions accumulate. Returns one row per stored
    version with its file, modification time and main fields. ``id_field`` is the documents' game ID field.
    """
    write_log = Dataset(spark, data_dir).detail_files
    bronze = Lakehouse.at(spark, out_dir).details
    ingest_document_writes(
        filter_by_day(write_log, "modified_at", run_date), bronze, id_field
    )
    return bronze.read().select(
        "file_name",
        "modified_at",
        "success",
        "data.store_appid",
        "data.name",
        "data.required_age",
        F.col("data.price_overview.final").alias("price_final"),
        F.array_size("data.genres").alias("genre_count"),
    )
