"""Landing folders, read as file listings: one row per file with its name, modification time and content."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playshelf.functions.times import utc_date
from playshelf.operators.ranking import latest_per_key
from playshelf.sources import schemas
from playshelf.sources.batches import (
    BATCH_COLUMN,
    PROGRESS_FOLDER,
    BatchFolder,
    batch_from_file_path,
)
from playshelf.sources.folders import ALL_FILES_OPTIONS, Folder
from playshelf.sources.progress import Ledger

NUM_SHARDS = 8
WRITE_ORDER = ["modified_at", "reply_id"]
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def is_json_file() -> Column:
    """Return a predicate matching ``*.json`` files. In-progress uploads have a different extension."""
    return F.col("file_name").endswith(".json")


def filter_json_files(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to ``*.json`` files."""
    return listing_df.filter(is_json_file())


def get_file_identity_columns(listing_df: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a file version."""
    return [name for name in listing_df.columns if name != "content"]


def deduplicate_json_files(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to ``*.json`` files and drop duplicate entries for the same file version."""
    return filter_json_files(listing_df).dropDuplicates(
        get_file_identity_columns(listing_df)
    )


def _shard(key_columns: list[Column]) -> Column:
    return F.pmod(F.hash(*key_columns), F.lit(NUM_SHARDS))


class LandingFolder:
    """Logical JSON files packed into a few large JSON Lines files, sharded by file key.

    One file per account per day would create billions of small objects, too many to list. Instead, each
    line holds a file's key, modification time, source response ID and, under ``content``, its JSON.
    A file is overwritten by writing the same key again; the latest version wins.

    Each run includes a small Parquet manifest, so its files can be listed without reading any JSON.
    """

    def __init__(
        self,
        folder: Folder,
        listing_schema: StructType,
        manifest_schema: StructType,
        keys: list[str],
        by_day: bool,
    ):
        self.schema = schemas.add_fields(listing_schema, reply_id=schemas.ID)
        self.manifest_schema = manifest_schema
        self.runs = BatchFolder(folder, self.schema)
        self.replies = Ledger(self.runs, "replies", "fetched_at")
        self.keys = keys
        self.by_day = by_day

    def _run(self, timestamp_column: str) -> Column:
        return (
            utc_date(timestamp_column).cast("string") if self.by_day else F.lit("all")
        )

    def land(
        self,
        responses_df: DataFrame,
        to_files: Callable[[DataFrame], DataFrame],
        add_manifest_columns: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Convert unprocessed responses with ``to_files`` and write each file, unless a newer version has landed.

        File content must be single-line JSON. ``add_manifest_columns`` is applied to the files as read back.
        """

        def write_runs(unprocessed_df: DataFrame, target: Folder) -> None:
            files_df = latest_per_key(to_files(unprocessed_df), self.keys, WRITE_ORDER)
            self._write_lines(
                self._newer(files_df, unprocessed_df.agg(F.min("fetched_at")).scalar()),
                target,
            )
            written_runs = target.names()
            manifests_dir = target / PROGRESS_FOLDER / "manifests"
            manifest_df = add_manifest_columns(self._lines([target])).select(
                *self.manifest_schema.names
            )
            manifest_df.withColumn(
                BATCH_COLUMN, self._run("modified_at")
            ).write.partitionBy(BATCH_COLUMN).parquet(manifests_dir.path)
            for run in written_runs:
                (manifests_dir / run).move_to(
                    (target / run / PROGRESS_FOLDER).create() / "manifest"
                )

        self.replies.take(
            responses_df,
            responses_df.select("reply_id", "fetched_at"),
            self._run("fetched_at"),
            write_runs,
        )

    def _newer(self, files_df: DataFrame, min_timestamp: Column) -> DataFrame:
        """Keep files newer than any landed version. Versions before their ``min_timestamp`` cannot supersede them."""
        landed_df = self._writes().filter(F.col("modified_at") >= min_timestamp)
        landed_df = landed_df.select(
            F.struct(*self.keys).alias("landed_name"),
            F.struct(*WRITE_ORDER).alias("landed_at"),
        )
        is_outdated = (F.struct(*self.keys) == F.col("landed_name")) & (
            F.struct(*WRITE_ORDER) <= F.col("landed_at")
        )
        return files_df.join(landed_df, is_outdated, "left_anti")

    def _write_lines(self, files_df: DataFrame, target: Folder) -> None:
        header = F.to_json(F.struct(*self.keys, *WRITE_ORDER), JSON_OPTIONS)
        line = F.concat(
            F.regexp_replace(header, r"\}\z", ',"content":'), "content", F.lit("}")
        )
        shard = _shard([F.col(name) for name in self.keys])
        lines_df = files_df.select(
            line.alias("line"),
            self._run("modified_at").alias(BATCH_COLUMN),
            shard.alias("shard"),
        )
        lines_df.write.partitionBy(BATCH_COLUMN, "shard").text(target.path)

    def runs_missing_from(self, target: BatchFolder) -> list[str]:
        """Return the landed runs that have no batch of the same name in ``target``, oldest first."""
        existing_batches = target.batches()
        return [run for run in self.runs.batches() if run not in existing_batches]

    def _writes(self) -> DataFrame:
        non_empty_runs = [
            run for run, folder in self.runs.batches().items() if folder.names()
        ]
        return self.runs.read_attached("manifest", self.manifest_schema, non_empty_runs)

    def manifest(self) -> DataFrame:
        """Return the latest manifest entry for each file, with its run in ``BATCH_COLUMN``."""
        return latest_per_key(self._writes(), self.keys, WRITE_ORDER)

    def _lines(self, folders: list[Folder]) -> DataFrame:
        if not folders:
            return self.runs.read_batches([])
        reader = self.runs.folder.spark.read.schema(self.schema).options(
            recursiveFileLookup=True, **JSON_OPTIONS
        )
        return reader.json([folder.path for folder in folders], mode="FAILFAST").select(
            "*", batch_from_file_path()
        )

    def files_of(self, *runs: str) -> DataFrame:
        """Read the files written by the given runs, each with its run in ``BATCH_COLUMN``."""
        run_dirs = self.runs.batches()
        return self._lines([run_dirs[run] for run in runs])

    def files(self, manifest_df: DataFrame | None = None) -> DataFrame:
        """Read the files for the given manifest entries (all by default), scanning only the runs that contain them."""
        manifest_df = self.manifest() if manifest_df is None else manifest_df
        files_df = self.files_of(
            *manifest_df.agg(F.collect_set(BATCH_COLUMN)).first()[0]
        )
        return files_df.join(
            manifest_df, [*self.keys, *WRITE_ORDER], "left_semi"
        ).select(*self.schema.names)

    def find(self, **key: object) -> DataFrame:
        """Look up the file with the given key, if any, scanning only one shard of its run."""
        key_literals = [
            F.lit(key[name]).cast(self.schema[name].dataType).alias(name)
            for name in self.keys
        ]
        matches_key = F.struct(*self.keys) == F.struct(*key_literals)
        run_dirs = self.runs.batches()
        locations = (
            self.manifest()
            .filter(matches_key)
            .select(BATCH_COLUMN, _shard(key_literals))
            .collect()
        )
        return (
            self._lines([run_dirs[run] / f"shard={shard}" for run, shard in locations])
            .filter(matches_key)
            .drop(BATCH_COLUMN)
        )


def get_snapshot_landing(folder: Folder) -> LandingFolder:
    """Return the landing folder for playtime snapshots, keyed by account and file name. Each run covers one day."""
    keys = ["account_id", "file_name"]
    return LandingFolder(
        folder, schemas.SNAPSHOT_FILES, schemas.SNAPSHOT_MANIFEST, keys, by_day=True
    )


def get_document_landing(folder: Folder) -> LandingFolder:
    """Return the landing folder for store documents, each named after the requested game."""
    return LandingFolder(
        folder,
        schemas.DETAIL_FILES,
        schemas.DOCUMENT_MANIFEST,
        ["file_name"],
        by_day=False,
    )


def _read_loose_files(
    folder: Folder, batch_bytes: int | None, *extra_columns: Column
) -> DataFrame:
    spark = folder.spark
    reader = (
        spark.read
        if batch_bytes is None
        else spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    )
    reader = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**ALL_FILES_OPTIONS, pathGlobFilter="*.json")
    )
    return reader.load(folder.required().path).select(
        *extra_columns,
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string"),
    )


def list_loose_documents(folder: Folder, batch_bytes: int | None = None) -> DataFrame:
    """Return a listing of the ``<game>.json`` documents written to a folder by an external process.

    If ``batch_bytes`` is set, stream new files in micro-batches of about that size.
    """
    return _read_loose_files(folder, batch_bytes)


def list_loose_snapshots(
    folder: Folder, account_id: int | None = None, batch_bytes: int | None = None
) -> DataFrame:
    """Return a listing of the ``<account>/<time>.json`` snapshots written to a folder by an external process.

    If ``account_id`` is set, all snapshots belong to that account and no subfolders are required. If
    ``batch_bytes`` is set, stream new files in micro-batches of about that size.
    """
    if account_id is not None:
        return _read_loose_files(
            folder, batch_bytes, F.lit(account_id).cast("bigint").alias("account_id")
        )
    path_account_id = F.regexp_extract("path", r"/(-?[0-9]+)/[^/]*\z", 1).try_cast(
        "bigint"
    )
    invalid_path_error = F.raise_error(
        F.concat(F.lit("a snapshot lies outside any account's folder: "), "path")
    )
    return _read_loose_files(
        folder,
        batch_bytes,
        F.coalesce(path_account_id, invalid_path_error).alias("account_id"),
    )
