"""Batch and streaming readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playshelf.session import configure
from playshelf.sources import schemas
from playshelf.sources.folders import Folder
from playshelf.sources.landing import list_loose_documents, list_loose_snapshots

PARSE_TASKS_SETTING = "spark.playshelf.parseTasks"

# Fallback locations used when ``<table>.parquet`` is missing: ingestion output or raw JSON files.
SUBFOLDERS = {
    "bronze_playtime": "bronze/playtime",
    "bronze_details": "bronze/details",
    "snapshot_files": "playtime",
    "detail_files": "details",
}
LOOSE_LISTINGS = {
    "snapshot_files": list_loose_snapshots,
    "detail_files": list_loose_documents,
}

BATCH_BYTES = 64 * 1024**3


class Dataset:
    """A directory of input tables, each stored at ``<table>.parquet`` (file or directory) or in ``SUBFOLDERS``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)

    def _find(self, table: str) -> Folder:
        parquet_location = self.folder / f"{table}.parquet"
        if (
            table in SUBFOLDERS
            and not parquet_location.exists()
            and (self.folder / SUBFOLDERS[table]).exists()
        ):
            return self.folder / SUBFOLDERS[table]
        return parquet_location

    def has(self, table: str) -> bool:
        """Return whether the table exists in this dataset."""
        return self._find(table).exists()

    def location(self, table: str) -> Folder:
        """Return the table's location. A missing table raises an error rather than being treated as empty."""
        return self._find(table).required()

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with the merged schema of all its files, including undeclared fields."""
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        return reader.parquet(self.location(table).path)

    def with_undeclared_columns(self, table: str, schema: StructType) -> DataFrame:
        """Read a table with its declared schema, followed by any extra columns found in its files."""
        extra_fields = [
            field
            for field in self.as_stored(table).schema
            if field.name not in schema.names
        ]
        return self.location(table).read(StructType(schema.fields + extra_fields))

    def is_loose(self, table: str) -> bool:
        """Return whether the table is stored as individual JSON files rather than a Parquet file listing."""
        return table in LOOSE_LISTINGS and not self.location(table).path.endswith(
            ".parquet"
        )

    def _declared(self, table: str, schema: StructType) -> DataFrame:
        location = self.location(table)
        return (
            LOOSE_LISTINGS[table](location)
            if self.is_loose(table)
            else location.read(schema)
        )

    @property
    def playtime(self) -> DataFrame:
        """Playtime counter history, with a row each time an account's game was added or changed."""
        return self._declared("bronze_playtime", schemas.BRONZE_PLAYTIME)

    @property
    def details(self) -> DataFrame:
        """Store document history, with one row per ingested version."""
        return self._declared("bronze_details", schemas.BRONZE_DETAILS)

    @property
    def details_with_documents(self) -> DataFrame:
        """Like :attr:`details`, plus the full JSON ``document`` for versions where ingestion retained it."""
        return self._declared(
            "bronze_details",
            schemas.add_fields(schemas.BRONZE_DETAILS, document=schemas.TEXT),
        )

    @property
    def snapshot_files(self) -> DataFrame:
        """The listing of the playtime landing folder, with each file's content."""
        return self._declared("snapshot_files", schemas.SNAPSHOT_FILES)

    @property
    def detail_files(self) -> DataFrame:
        """The file versions written to the document landing folder, with their content."""
        return self._declared("detail_files", schemas.DETAIL_FILES)

    @property
    def library_replies(self) -> DataFrame:
        """Raw responses from the owned-games API."""
        return self._declared("library_replies", schemas.LIBRARY_REPLIES)

    @property
    def detail_replies(self) -> DataFrame:
        """Raw responses from the store API."""
        return self._declared("detail_replies", schemas.DETAIL_REPLIES)

    @property
    def rate_quotes(self) -> DataFrame:
        """Raw responses from the exchange-rate API."""
        return self._declared("rate_quotes", schemas.RATE_QUOTES)

    @property
    def hardware_scores(self) -> DataFrame:
        """Published CPU and GPU benchmark scores, or an empty DataFrame if the table is missing."""
        if not self.has("hardware_scores"):
            return self.spark.createDataFrame([], schemas.HARDWARE_SCORES)
        return self._declared("hardware_scores", schemas.HARDWARE_SCORES)


class StreamingDataset(Dataset):
    """A dataset that streams its tables in place, in micro-batches of about ``batch_bytes`` of input files."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES):
        super().__init__(spark, path)
        self.batch_bytes = batch_bytes

    def _declared(self, table: str, schema: StructType) -> DataFrame:
        if self.is_loose(table):
            return LOOSE_LISTINGS[table](
                self.location(table), batch_bytes=self.batch_bytes
            )
        return self.location(table).stream(schema, maxBytesPerTrigger=self.batch_bytes)


def repartition_for_parsing(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition to the task count in ``PARSE_TASKS_SETTING`` before expensive per-row processing.

    JSON and HTML compress so well that one small file can take seconds to parse. Use the setting when the input has
    fewer splits than there are cores; if it is unset, no shuffle occurs.
    """
    num_partitions = df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return (
        df.repartition(int(num_partitions), *partition_keys) if num_partitions else df
    )
