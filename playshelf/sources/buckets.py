"""Parquet folders bucketed by key, so that Spark can join and group on that key without a shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playshelf.functions.scalars import quoted, sql_string_literal
from playshelf.session import switched_on, get_task_count
from playshelf.sources.folders import Folder

# Without this setting, Spark looks for streaming sink metadata under a multi-folder glob path and logs an exception.
IGNORE_STREAM_METADATA_SETTING = "spark.sql.streaming.fileStreamSink.ignoreMetadata"


class BucketSpec:
    """The bucket layout shared by all subfolders of a table, exposed to Spark through a short-lived catalog entry."""

    def __init__(self, folder: Folder, schema: StructType, keys: list[str]):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.keys = keys

    @cached_property
    def count(self) -> int:
        """The number of buckets, fixed at the task count of the first session that used the table."""
        count_folder = self.folder / "_buckets"
        if not count_folder.names():
            (count_folder / str(get_task_count(self.spark))).create()
        return int(count_folder.names()[0])

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        name = f"buckets_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            # The table is external, so dropping it does not delete its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets, so that the bucketed side of a join is not shuffled."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, target: Folder) -> None:
        """Write one sorted file per non-empty bucket."""
        writer = (
            self.arranged(df.to(self.schema))
            .write.bucketBy(self.count, *self.keys)
            .sortBy(*self.keys)
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=target.uri)

    def read(
        self, parts: Sequence[Folder], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read ``parts`` in a single scan. If ``lookup_keys`` is given, prune buckets that cannot contain them."""
        location = f"{self.folder.uri}/{{{','.join(part.name for part in parts)}}}"
        with switched_on(
            self.spark, IGNORE_STREAM_METADATA_SETTING
        ), self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet LOCATION {sql_string_literal(location)} "
                f"CLUSTERED BY ({', '.join(map(quoted, self.keys))}) INTO {self.count} BUCKETS"
            )
            df = self.spark.table(name)
        if lookup_keys is None:
            return df
        bucket_ids = lookup_keys.agg(
            F.collect_set(F.pmod(F.hash(*self.keys), F.lit(self.count)))
        ).first()[0]
        return df.filter(
            F.regexp_extract("_metadata.file_name", r"_([0-9]+)\.", 1)
            .cast("int")
            .isin(bucket_ids)
        )
