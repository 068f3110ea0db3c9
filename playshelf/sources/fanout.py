"""Write tables whose rows are exploded by label, without re-encoding strings for every output row.

Spark's Parquet writer copies, hashes and compares every string in every row. Arrow's writer accepts dictionary-encoded
strings, so each task encodes them before exploding its rows. The output is standard Parquet.
"""

import math
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playshelf.sources.folders import Folder

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate row group limits: bytes before the explode, and rows after it.
ROW_GROUP_BYTES = 16 * 1024**2
ROW_GROUP_ROWS = 250_000
# Target rows per read task, and a cap on the number of scans this can add to a query plan.
ROWS_PER_TASK = 1_000_000
MAX_SCANS = 32


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, which is unescaped and may use ``s3a`` or ``s3n``."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _arrow_reaches(folder: Folder) -> bool:
    try:
        filesystem, path = _resolve_filesystem(folder.uri)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _dictionary_encode_strings(values: pa.Array) -> pa.Array:
    if pa.types.is_list(values.type):
        return pa.ListArray.from_arrays(
            values.offsets,
            _dictionary_encode_strings(values.values),
            mask=values.is_null(),
        )
    return (
        values.dictionary_encode()
        if values.type in (pa.string(), pa.large_string())
        else values
    )


def _take_rows(table: pa.Table, indices: pa.Array) -> dict[str, pa.Array]:
    return {
        name: _dictionary_encode_strings(table[name].combine_chunks()).take(indices)
        for name in table.column_names
    }


def _explode_runs(
    per_row: pa.Table, shared: pa.Table, runs: pa.Array, by: str
) -> pa.Table:
    """Combine each row of ``per_row`` with the ``shared`` row indexed by ``runs``, and explode by its labels."""
    label_columns = [name for name in shared.column_names if name.startswith(f"{by}:")]
    labels = pa.table(
        {
            name.removeprefix(f"{by}:"): pc.list_flatten(shared[name])
            for name in label_columns
        }
    )
    offsets = np.append(0, np.cumsum(shared[by].to_numpy()))
    label_indices = pa.ListArray.from_arrays(offsets, np.arange(len(labels))).take(runs)
    row_indices = label_indices.value_parent_indices()
    return pa.table(
        _take_rows(per_row, row_indices)
        | _take_rows(shared.drop_columns([by, *label_columns]), runs.take(row_indices))
        | _take_rows(labels, label_indices.flatten())
    )


def _iter_row_groups(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[pa.Table]:
    """Yield exploded row groups from batches in the :meth:`ExplodedFrame._in_runs` layout. A run may span batches."""
    carryover_run = []
    for packed in _buffer_batches(batches):
        per_row = packed.select(range(packed.column_names.index(by))).combine_chunks()
        is_run_start = packed[by].is_valid().to_numpy()
        shared = pa.concat_tables(
            [
                *carryover_run,
                packed.drop_columns(per_row.column_names).filter(is_run_start),
            ]
        ).combine_chunks()
        run_indices = np.cumsum(is_run_start) + len(carryover_run) - 1
        carryover_run = [shared[-1:]]
        row_group_ids = (
            np.cumsum(shared[by].take(run_indices).to_numpy()) - 1
        ) // ROW_GROUP_ROWS
        for row_indices in np.split(
            np.arange(len(packed)), np.flatnonzero(np.diff(row_group_ids)) + 1
        ):
            unique_runs, local_run_indices = np.unique(
                run_indices[row_indices], return_inverse=True
            )
            yield _explode_runs(
                per_row.take(row_indices),
                shared.take(unique_runs),
                pa.array(local_run_indices),
                by,
            )


def _write_file(
    uri: str, by: str, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's rows, if any, to a uniquely named Parquet file and yield the file name."""
    file_name = f"part-{uuid.uuid4().hex}.parquet"
    writer = None
    filesystem, path = _resolve_filesystem(f"{uri}/{file_name}")
    with ExitStack() as stack:
        for row_group in _iter_row_groups(batches, by):
            table = row_group.select(columns)
            if writer is None:
                options = {
                    "filesystem": filesystem,
                    "store_schema": False,
                    "write_batch_size": 16_384,
                }
                writer = stack.enter_context(
                    pq.ParquetWriter(path, table.schema, **options)
                )
            writer.write_table(table)
    pa.default_memory_pool().release_unused()
    if writer is not None:
        yield pa.record_batch([[file_name]], names=["name"])


@dataclass(frozen=True)
class ExplodedFrame:
    """The ``columns`` of ``packed``, exploded on the struct array ``by``. A row with no structs is kept, with nulls.

    A partition may contain runs of consecutive rows with the same array and ``shared`` columns. If the boolean column
    ``first`` marks the start of each run, those values are sent to the writer once per run instead of once per row.
    """

    packed: DataFrame
    by: str
    columns: list[str]
    first: str | None = None
    shared: Sequence[str] = ()

    def rows(self) -> DataFrame:
        """Return the exploded DataFrame."""
        return self.packed.select("*", F.inline_outer(self.by)).select(*self.columns)

    @property
    def schema(self) -> StructType:
        """The schema of the exploded DataFrame."""
        return self.rows().schema

    def _in_runs(self) -> DataFrame:
        """Select the per-row columns, the label count as ``by``, one array per label field, then the shared columns.

        Columns from ``by`` onward are null or empty unless the row starts a run. Spark recomputes the batch size after
        each row, which is slow for structs and null arrays, so these placeholders use neither.
        """
        is_run_start = F.col(self.first) if self.first else F.lit(True)
        column_types = {field.name: field.dataType for field in self.packed.schema}
        placeholders = {
            name: F.array() if isinstance(column_types[name], ArrayType) else None
            for name in self.shared
        }
        labels = F.when(F.size(self.by) > 0, F.col(self.by)).otherwise(
            F.array(F.lit(None))
        )
        label_arrays = {
            f"{self.by}:{name}": labels[name]
            for name in column_types[self.by].elementType.names
        }
        return self.packed.select(
            *[
                name
                for name in column_types
                if name in self.columns and name not in self.shared
            ],
            F.when(is_run_start, F.size(labels)).alias(self.by),
            *[
                F.when(is_run_start, values).otherwise(F.array()).alias(name)
                for name, values in label_arrays.items()
            ],
            *[
                F.when(is_run_start, F.col(name)).otherwise(placeholder).alias(name)
                for name, placeholder in placeholders.items()
            ],
        )

    def write(self, target: Folder) -> None:
        """Write the exploded rows to a new folder, falling back to Spark's writer if Arrow cannot access it."""
        if not _arrow_reaches(target.create()):
            self.rows().write.parquet(target.path, mode="append", compression="snappy")
            return
        with target.staging() as staging_dir:
            write_file = partial(_write_file, staging_dir.uri, self.by, self.columns)
            # Spark returns one attempt's file name per task, so failed or duplicate attempts are never committed.
            for file in self._in_runs().mapInArrow(write_file, "name string").collect():
                (staging_dir / file.name).move_to(target / file.name)
        if not target.names():
            self.rows().limit(0).write.parquet(target.path, mode="append")


def read_in_row_sized_tasks(df: DataFrame, folder: Folder) -> DataFrame:
    """Read the table stored in ``folder``, sizing tasks by row count instead of bytes.

    An exploded row takes only a few bytes on disk, so Spark would assign tens of millions to each task, leaving most
    cores waiting on a straggler. Each scan gets about one task per core, so files are split round-robin across scans.
    """
    paths = [(folder / name).path for name in folder.names()]
    rows_per_scan = ROWS_PER_TASK * folder.spark.sparkContext.defaultParallelism
    num_scans = min(math.ceil(df.count() / rows_per_scan), len(paths), MAX_SCANS)
    if num_scans <= 1:
        return df
    scan_dfs = [
        folder.spark.read.schema(df.schema).parquet(*paths[i::num_scans])
        for i in range(num_scans)
    ]
    return reduce(DataFrame.union, scan_dfs)
