"""Lakehouse storage layout, from landing to gold, and the corresponding catalog tables."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playshelf.functions.scalars import quoted, sql_string_literal
from playshelf.session import configure, run_concurrently
from playshelf.sources import schemas
from playshelf.sources.batches import BatchFolder
from playshelf.sources.dataset import SUBFOLDERS
from playshelf.sources.fanout import ExplodedFrame, read_in_row_sized_tasks
from playshelf.sources.folders import Folder
from playshelf.sources.landing import get_document_landing, get_snapshot_landing
from playshelf.sources.scratch import resolve_output_folder

PREFIX_SETTING = "spark.playshelf.namespacePrefix"


@dataclass(frozen=True)
class Table:
    """A table definition: its layer, name and catalog comment."""

    layer: str
    name: str
    comment: str

    @property
    def key(self) -> str:
        """The ``<layer>.<name>`` identifier of the table within a lakehouse."""
        return f"{self.layer}.{self.name}"


class Lakehouse:
    """All of the application's data, stored under one root folder.

    Tables are registered in the ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold`` namespaces. A table
    is replaced by writing a new folder and updating its catalog location. Readers never see a partially written
    table, a failed refresh leaves the previous version in place, and no job deletes data.
    """

    def __init__(self, root: Folder, prefix: str = ""):
        self.spark = configure(root.spark)
        self.root = root
        self.prefix = prefix
        self.snapshots = get_snapshot_landing(root / "landing" / "playtime")
        self.documents = get_document_landing(root / "landing" / "details")
        self.playtime = BatchFolder(
            root / SUBFOLDERS["bronze_playtime"], schemas.INGESTED_PLAYTIME
        )
        self.details = BatchFolder(
            root / SUBFOLDERS["bronze_details"], schemas.INGESTED_DETAILS
        )
        self.releases = root / "releases"

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Lakehouse:
        """Return the lakehouse at ``path``, or a new one in the shared folder if no path is given.

        Unless configured in the session, the namespace prefix is derived from the root URI so it is unique per root.
        """
        root = resolve_output_folder(spark, path)
        return cls(
            root,
            spark.conf.get(
                PREFIX_SETTING,
                f"shelf_{hashlib.sha256(root.uri.encode()).hexdigest()[:12]}_",
            ),
        )

    def name_of(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{quoted(self.prefix + table.layer)}.{quoted(table.name)}"

    def read(self, table: Table) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self.name_of(table))

    def _released(self) -> dict[str, str]:
        """Map each ``<layer>.<name>`` key to the subfolder of the table's current published version."""
        release_names = self.releases.names()
        return (
            dict(
                entry.split("=")
                for entry in (self.releases / release_names[-1]).names()
            )
            if release_names
            else {}
        )

    def has(self, table: Table) -> bool:
        """Return whether a full-refresh table has a published version."""
        return table.key in self._released()

    def last_written(self, table: Table) -> DataFrame:
        """Point the catalog at the table's latest published version and read it.

        This registers the table in a new session's empty catalog and repairs an interrupted catalog update.
        """
        version_dir = (
            self.root / table.layer / table.name
        ).required() / self._released()[table.key]
        self._point_at(
            TableVersion(
                table, version_dir, self.spark.read.parquet(version_dir.path).schema
            )
        )
        return self.read(table)

    def superseded(self) -> list[Folder]:
        """Return the folders of superseded table versions, which a retention policy may delete."""
        current_versions = {
            self.root / key.replace(".", "/", 1): current
            for key, current in self._released().items()
        }
        return [
            table_dir / name
            for table_dir, current in current_versions.items()
            for name in table_dir.names()
            if name < current
        ]

    def _create(
        self, table: Table, schema: StructType, location: Folder, clause: str = ""
    ) -> None:
        namespace = quoted(self.prefix + table.layer)
        layer_dir = self.root / table.layer
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {sql_string_literal(layer_dir.uri)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({schema.toNullable().toDDL()}) USING parquet "
            f"{clause} COMMENT {sql_string_literal(table.comment)} LOCATION {sql_string_literal(location.uri)}"
        )

    def _relocate(self, table: Table, location: Folder) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name_of(table)} SET LOCATION {sql_string_literal(location.uri)}"
        )

    def declare(self, table: Table, schema: StructType, location: Folder) -> DataFrame:
        """Register existing files as an external table, or update its location if it exists, and read it."""
        if self.spark.catalog.tableExists(self.name_of(table)):
            self._relocate(table, location)
        else:
            self._create(
                table, schema, location, "OPTIONS (recursiveFileLookup 'true')"
            )
        return self.read(table)

    def _generations(self, table: Table, schema: StructType) -> BatchFolder:
        return BatchFolder(self.root / table.layer / table.name, schema)

    def write(
        self, dfs_by_table: dict[Table, DataFrame | ExplodedFrame]
    ) -> list[TableVersion]:
        """Write new versions of the given tables concurrently, without publishing them."""

        def write_version(table: Table) -> TableVersion:
            df = dfs_by_table[table]
            version_id = uuid.uuid4().hex
            versions = self._generations(table, df.schema)
            if isinstance(df, ExplodedFrame):
                with versions.writing(version_id) as target:
                    df.write(target)
            else:
                versions.append(version_id, df)
            return TableVersion(table, versions.batches()[version_id], df.schema)

        return run_concurrently(self.spark, write_version, dfs_by_table)

    def publish(self, versions: list[TableVersion]) -> None:
        """Commit the table versions as one release with a single rename, then point the catalog at them."""
        current_versions = self._released() | {
            version.table.key: version.folder.name for version in versions
        }
        with self.releases.publishing(
            f"{len(self.releases.names()) + 1:08d}"
        ) as release_dir:
            for key, name in current_versions.items():
                (release_dir / f"{key}={name}").create()
        for version in versions:
            self._point_at(version)

    def _point_at(self, version: TableVersion) -> None:
        table = version.table
        table_name = self.name_of(version.table)
        if self.spark.catalog.tableExists(table_name):
            if self.read(table).schema.simpleString() == version.schema.simpleString():
                self._relocate(table, version.folder)
                return
            # The table is external, so dropping it discards the old schema but keeps the data files.
            self.spark.sql(f"DROP TABLE {table_name}")
        self._create(table, version.schema, version.folder)

    def replace(self, table: Table, df: DataFrame | ExplodedFrame) -> DataFrame:
        """Fully refresh a table and read it back."""
        (version,) = self.write({table: df})
        self.publish([version])
        return (
            read_in_row_sized_tasks(self.read(table), version.folder)
            if isinstance(df, ExplodedFrame)
            else self.read(table)
        )

    def replace_days(
        self, table: Table, df: DataFrame, date_column: str, days: Iterable[date]
    ) -> DataFrame:
        """Replace the given daily partitions of a table partitioned by ``date_column``, and read it back."""
        versions = self._generations(table, df.schema)
        version_id = uuid.uuid4().hex
        with versions.writing(version_id) as target:
            df.write.partitionBy(date_column).parquet(target.path)
            for day in days:
                target.partition(date_column, day)

        # Also register partitions from earlier runs, so that a session-scoped catalog does not lose them.
        latest_partitions = {
            partition_name: folder / partition_name
            for folder in versions.batches().values()
            for partition_name in folder.names()
        }
        self._create(
            table, df.schema, versions.folder, f"PARTITIONED BY ({quoted(date_column)})"
        )
        table_name = self.name_of(table)
        for partition_name, folder in latest_partitions.items():
            partition_spec = f"PARTITION ({quoted(date_column)} = {sql_string_literal(partition_name.removeprefix(date_column + '='))})"
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_spec} LOCATION {sql_string_literal(folder.uri)}"
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} {partition_spec} SET LOCATION {sql_string_literal(folder.uri)}"
            )
        return self.read(table).select(*df.columns)


@dataclass(frozen=True)
class TableVersion:
    """A stored version of a table's data."""

    table: Table
    folder: Folder
    schema: StructType

    def read(self) -> DataFrame:
        """Read this version's data."""
        return self.folder.read(self.schema)
