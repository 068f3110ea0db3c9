"""Incrementally written tables, stored as one subfolder per batch.

A batch is committed with a single rename, and its folder name serves as the commit marker. Writing the
same batch name again is a no-op, which makes every incremental job safe to restart. Assumes a single
writer at a time.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playshelf.operators.joins import join_lookup, anti_join_existing
from playshelf.operators.ranking import latest_per_key
from playshelf.sources import schemas
from playshelf.sources.buckets import BucketSpec
from playshelf.sources.folders import Folder

BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
BATCH_FOLDER_PATTERN = re.compile(rf"[0-9]{{8}}-({BATCH_NAME_PATTERN.pattern})")
# A compacted part's name includes the number of parts it replaces and the batch that triggered the compaction.
PART_NAME_PATTERN = re.compile(r"(?:compacted-([0-9]+)-)?(.*)")
# Column that identifies a row's batch when several batches are written at once.
BATCH_COLUMN = "batch"
# Hidden subfolder that holds the metadata of a batch or table.
PROGRESS_FOLDER = "_progress"


def batch_from_file_path() -> Column:
    """Extract ``BATCH_COLUMN`` from the path of a row's source file, at any depth within a batch folder."""
    return F.regexp_extract(
        "_metadata.file_path", rf".*/{BATCH_FOLDER_PATTERN.pattern}/", 1
    ).alias(BATCH_COLUMN)


class BatchFolder:
    """An append-only Parquet table. A missing folder is treated as an empty table."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = schema

    def batches(self, before: str | None = None) -> dict[str, Folder]:
        """Return committed batch folders by name, oldest first, optionally only those preceding batch ``before``."""
        committed = {}
        for match in filter(
            None, map(BATCH_FOLDER_PATTERN.fullmatch, self.folder.names())
        ):
            if match[1] == before:
                break
            committed[match[1]] = self.folder / match[0]
        return committed

    def has(self, batch: str) -> bool:
        """Return whether a batch has been committed."""
        return batch in self.batches()

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.folder.spark.createDataFrame([], self.schema).limit(0)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.folder.read(self.schema) if self.folder.exists() else self.empty()

    def stream(self) -> DataFrame:
        """Read the table as a stream that picks up new batches as they are committed."""
        return self.folder.create().stream(self.schema)

    def _scan(self, folders: list[Folder], schema: StructType | str) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return (
                spark.createDataFrame([], schema)
                .limit(0)
                .withColumn(BATCH_COLUMN, F.lit(""))
            )
        return (
            spark.read.schema(schema)
            .parquet(*[folder.path for folder in folders])
            .select("*", batch_from_file_path())
        )

    def read_batches(self, batches: Iterable[str]) -> DataFrame:
        """Read the given batches in a single scan, adding ``BATCH_COLUMN``."""
        folders = self.batches()
        return self._scan([folders[batch] for batch in batches], self.schema)

    def read_batch(self, batch: str) -> DataFrame:
        """Read a single batch."""
        return self.batches()[batch].read(self.schema)

    def read_last(self) -> DataFrame:
        """Read the latest batch, or return an empty DataFrame if there is none."""
        return self.read_batches(list(self.batches())[-1:]).drop(BATCH_COLUMN)

    def read_attached(
        self, name: str, schema: StructType | str, batches: Iterable[str]
    ) -> DataFrame:
        """Read a metadata table from each given batch's ``PROGRESS_FOLDER``, adding ``BATCH_COLUMN``."""
        folders = self.batches()
        return self._scan(
            [folders[batch] / PROGRESS_FOLDER / name for batch in batches], schema
        )

    def sizes(self) -> dict[str, int]:
        """Return each batch's row count, oldest first. Counts are computed once and cached in the batch's metadata."""
        count_folders = {
            batch: folder / PROGRESS_FOLDER / "rows"
            for batch, folder in self.batches().items()
        }
        if uncounted := [
            batch
            for batch, count_folder in count_folders.items()
            if not count_folder.names()
        ]:
            counts = dict(
                self.read_batches(uncounted).groupBy(BATCH_COLUMN).count().collect()
            )
            for batch in uncounted:
                (count_folders[batch] / str(counts.get(batch, 0))).create()
        return {
            batch: int(count_folder.names()[0])
            for batch, count_folder in count_folders.items()
        }

    def _next_folder_name(self, batch: str) -> str:
        if not BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"a batch name takes letters, digits, '-' and '_', not {batch!r}"
            )
        sequence_numbers = [
            int(name[:8])
            for name in self.folder.names()
            if BATCH_FOLDER_PATTERN.fullmatch(name)
        ]
        return f"{max(sequence_numbers, default=0) + 1:08d}-{batch}"

    def adopt(self, batch: str, staged_folder: Folder) -> None:
        """Commit a staged folder as the next batch, unless that batch already exists."""
        if not self.has(batch):
            staged_folder.move_to(self.folder.create() / self._next_folder_name(batch))

    def writing(self, batch: str) -> AbstractContextManager[Folder]:
        """Provide a staging folder for a batch, and commit it if the ``with`` block exits without an error."""
        return self.folder.publishing(self._next_folder_name(batch))

    @contextmanager
    def writing_each(self, batches: Sequence[str]) -> Iterator[Folder]:
        """Yield a staging folder for a write partitioned by ``BATCH_COLUMN``, then commit each batch in order."""
        with self.folder.staging() as staging:
            yield staging / "rows"
            for batch in batches:
                self.adopt(batch, (staging / "rows").partition(BATCH_COLUMN, batch))

    def append(self, batch: str, df: DataFrame) -> None:
        """Append ``df`` as a batch, unless that batch already exists."""
        if not self.has(batch):
            with self.writing(batch) as target:
                df.write.parquet(target.path, compression="snappy")


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, updated by upserts.

    Each batch writes only the affected rows to a new part, and reads resolve each key to the latest part containing
    it. All parts are bucketed identically by key, so only incoming rows are shuffled. Once there are more than
    ``compact_every`` parts, the newest are compacted. An older part is included only if it is no larger than the
    newer parts combined.

    If ``lineage`` is given, only those batches are visible, which lets a job reprocess from an earlier state.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: list[str],
        compact_every: int = 8,
        lineage: Collection[str] | None = None,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.changes = BatchFolder(folder, schema)
        self.buckets = BucketSpec(
            folder, schemas.add_fields(schema, _version=schemas.ID), keys
        )
        self.keys = keys
        self.compact_every = compact_every
        self.lineage = lineage

    def _live(self, before: str | None = None) -> list[Folder]:
        live_parts = []
        for name, folder in self.changes.batches(before).items():
            replaced_count, batch = PART_NAME_PATTERN.fullmatch(name).groups(0)
            if self.lineage is None or batch in self.lineage:
                live_parts[len(live_parts) - int(replaced_count) :] = [folder]
        return live_parts

    def _versions(
        self, parts: list[Folder], matching: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            return self.changes.empty()
        if matching is None:
            return self.buckets.read(parts)
        if matching.columns != self.keys:
            return join_lookup(
                self.buckets.read(parts), matching, matching.columns, "left_semi"
            )
        return self.buckets.read(parts, matching).join(
            self.buckets.arranged(matching), self.keys, "left_semi"
        )

    def _newest(
        self, parts: list[Folder], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._versions(parts, matching)
        df = latest_per_key(df, self.keys, ["_version"]) if len(parts) > 1 else df
        return df.select(*self.changes.schema.names)

    def read(
        self, matching: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        If ``matching`` is given, with some or all of the key columns, only the rows that match it are returned.
        """
        return self._newest(self._live(before), matching)

    def unseen(self, df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table, or in its state prior to batch ``before``.

        ``df`` must have unique keys.
        """
        parts = self._live(before)
        return (
            anti_join_existing(
                self.buckets.arranged(df), self._versions(parts), self.keys
            )
            if parts
            else df
        )

    def _append(self, name: str, df: DataFrame) -> None:
        if not self.changes.has(name):
            with self.changes.writing(name) as target:
                self.buckets.write(
                    df.withColumn("_version", F.lit(len(self.changes.batches()))),
                    target,
                )

    def upsert(self, batch: str, df: DataFrame) -> None:
        """Insert or replace the rows of ``df``, which must have unique keys. Idempotent per batch name."""
        self._append(batch, df)
        if len(live_parts := self._live()) > self.compact_every:
            sizes = [part.size() for part in live_parts]
            compact_count = 2
            while compact_count < len(live_parts) and sizes[-compact_count - 1] <= sum(
                sizes[-compact_count:]
            ):
                compact_count += 1
            self._append(
                f"compacted-{compact_count}-{batch}",
                self._newest(live_parts[-compact_count:]),
            )

    def merge(
        self,
        batch: str,
        df: DataFrame,
        combine: Callable[[DataFrame, Column], DataFrame],
    ) -> None:
        """Combine ``df`` with the existing rows for its keys, flagged as ``stored``, and upsert the result.

        ``combine(df, aggregate)`` must group by the keys and include ``aggregate`` in its aggregations. To avoid a
        sort, the existing rows include superseded versions, which cannot affect a maximum or minimum.
        """
        if self.changes.has(batch):
            return
        existing = self._versions(self._live(), df.select(*self.keys).distinct()).drop(
            "_version"
        )
        incoming = df.withColumn("stored", F.lit(False))
        existing = existing.withColumn("stored", F.lit(True))
        has_incoming_rows = (~F.bool_and("stored")).alias("_touched")
        combined = combine(
            incoming.unionByName(existing, allowMissingColumns=True), has_incoming_rows
        )
        self.upsert(batch, combined.filter("_touched").drop("_touched"))
