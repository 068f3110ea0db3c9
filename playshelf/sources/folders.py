"""Folder operations for any Hadoop-compatible filesystem."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, a file stream ignores late-arriving files that are more than a week older than its newest file.
ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


class Folder:
    """A Hadoop path with the filesystem operations that jobs need alongside Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def required(self) -> Folder:
        """Return this folder, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self

    def create(self) -> Folder:
        """Create this folder and its parents if missing, and return it."""
        self._file_system.mkdirs(self._location)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all Parquet files at or below this path with the given schema."""
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, schema: StructType | str, **options: object) -> DataFrame:
        """Like :meth:`read`, but as a stream that processes each file once, including files added later."""
        return (
            self.spark.readStream.schema(schema)
            .options(**ALL_FILES_OPTIONS, **options)
            .parquet(self.path)
        )

    def partition(self, column: str, value: object) -> Folder:
        """Return the ``column=value`` partition directory, creating an empty one if it does not exist."""
        return (self / f"{column}={value}").create()

    def move_to(self, target: Folder) -> None:
        """Rename this folder. The target must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def temporary(self, name: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        temp_dir = (self / f"{name}-{uuid.uuid4().hex}").create()
        temp_dir._file_system.deleteOnExit(temp_dir._location)
        return temp_dir

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging subfolder and delete it on exit."""
        staging_dir = (self / f"_staging-{uuid.uuid4().hex}").create()
        try:
            yield staging_dir
        finally:
            staging_dir._file_system.delete(staging_dir._location, True)

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging folder to write to, and rename it to the subfolder ``name`` on success.

        Readers never see partial output, provided the filesystem supports atomic directory renames.
        """
        with self.staging() as staging_dir:
            yield staging_dir / name
            (staging_dir / name).create().move_to(self / name)
