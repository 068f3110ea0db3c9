"""Track which inputs a job has processed. No time watermark is used, so late-arriving rows are processed normally."""

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playshelf.functions.times import utc_date
from playshelf.sources.batches import BATCH_COLUMN, PROGRESS_FOLDER, BatchFolder
from playshelf.sources.folders import Folder
from playshelf.sources.scratch import observe_metrics

FILE_KEY = ["file_path", "file_size", "file_modification_time"]
FILE_STATS_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp, month date, rows bigint, checksum bigint"


class Ledger:
    """Tracks which inputs of one ``kind``, such as files or API responses, were processed into a table's batches.

    Each batch stores the keys of its inputs. Data and keys are committed in the same rename, so each input is
    processed exactly once even if a job is interrupted.
    """

    def __init__(self, target: BatchFolder, kind: str, timestamp_column: str):
        self.target = target
        self.kind = kind
        self.moment = timestamp_column

    def runs(self) -> dict[str, str]:
        """Map each batch created by this ledger to its run name, oldest first."""
        prefix = f"{self.kind}-"
        ledger_batches = [
            batch for batch in self.target.batches() if batch.startswith(prefix)
        ]
        return {
            batch: batch.removeprefix(prefix).rpartition("-")[0]
            for batch in ledger_batches
        }

    def taken(self, schema: StructType | str) -> DataFrame:
        """Return the keys of all inputs processed so far."""
        return self.target.read_attached(self.kind, schema, self.runs()).drop(
            BATCH_COLUMN
        )

    def take(
        self,
        source_df: DataFrame,
        keys_df: DataFrame,
        run: Column,
        write_fn: Callable[[DataFrame, Folder], None],
    ) -> list[str]:
        """Write one batch per ``run`` for the unprocessed inputs in ``keys_df``, and return the batch names.

        ``keys_df`` holds the columns of ``source_df`` that identify an input, including its timestamp. ``write_fn``
        receives the full rows and must partition its output by run, as ``BATCH_COLUMN``. This writes all runs in a
        single pass, after which they are published in order.
        """
        if self.runs():
            keys_df = keys_df.join(
                self.taken(keys_df.schema), keys_df.columns, "left_anti"
            )
        with self.target.folder.staging() as staging_dir:
            keys_dir = staging_dir / "names"
            data_dir = staging_dir / "rows"
            new_keys_df, metrics = observe_metrics(
                keys_df,
                oldest=F.min(F.unix_micros(self.moment)),
                runs=F.collect_set(run),
            )
            new_keys_df.withColumn(BATCH_COLUMN, run).write.partitionBy(
                BATCH_COLUMN
            ).parquet(keys_dir.path)
            batches = {
                run_name: f"{self.kind}-{run_name}-{uuid.uuid4().hex}"
                for run_name in sorted(metrics.get["runs"])
            }
            if batches:
                # The timestamp filter lets the scan skip the content of older inputs.
                recent_df = source_df.filter(
                    F.col(self.moment)
                    >= F.timestamp_micros(F.lit(metrics.get["oldest"]))
                )
                write_fn(
                    recent_df.join(
                        keys_dir.read(keys_df.schema), keys_df.columns, "left_semi"
                    ),
                    data_dir,
                )
            for run_name, batch in batches.items():
                keys_dir.partition(BATCH_COLUMN, run_name).move_to(
                    (
                        data_dir.partition(BATCH_COLUMN, run_name) / PROGRESS_FOLDER
                    ).create()
                    / self.kind
                )
                self.target.adopt(batch, data_dir.partition(BATCH_COLUMN, run_name))
        return list(batches.values())


def compute_monthly_fingerprints(
    table_dir: Folder, timestamp_column: str, progress_dir: Folder
) -> dict[date, str]:
    """Map each UTC month in a Parquet table, in order, to a fingerprint that changes when the month gains rows.

    File statistics are cached in ``progress_dir``, so files older than the oldest new or modified file are not read.
    """
    stats_store = BatchFolder(progress_dir, FILE_STATS_SCHEMA)
    file_columns = [F.col("_metadata")[name].alias(name) for name in FILE_KEY]
    listing_df = (
        table_dir.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_dir.path)
        .select(*file_columns)
    )
    stats_df = stats_store.read_last().join(listing_df, FILE_KEY, "left_semi")
    min_modified_micros = (
        listing_df.join(stats_df, FILE_KEY, "left_anti")
        .agg(F.unix_micros(F.min("file_modification_time")))
        .first()[0]
    )
    if min_modified_micros is not None:
        is_recent = F.col("file_modification_time") >= F.timestamp_micros(
            F.lit(min_modified_micros)
        )
        recent_df = (
            table_dir.read(f"{timestamp_column} timestamp")
            .select(*file_columns, timestamp_column)
            .filter(is_recent)
        )
        aggregated_df = recent_df.groupBy(
            *FILE_KEY, F.trunc(utc_date(timestamp_column), "month").alias("month")
        ).agg(
            F.count("*").alias("rows"),
            F.sum(F.hash(timestamp_column)).alias("checksum"),
        )
        # Union with the listing so that files with no rows are also recorded.
        new_stats_df = aggregated_df.unionByName(
            listing_df.filter(is_recent), allowMissingColumns=True
        )
        stats_store.append(
            uuid.uuid4().hex, stats_df.filter(~is_recent).unionByName(new_stats_df)
        )
        stats_df = stats_store.read_last()
    monthly_totals = (
        stats_df.dropna(subset="month")
        .groupBy("month")
        .sum("rows", "checksum")
        .collect()
    )
    return {
        month: f"{row_count}-{checksum % 2**32:08x}"
        for month, row_count, checksum in sorted(monthly_totals)
    }
