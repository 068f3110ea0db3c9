"""Helpers for running a streaming query until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playshelf.session import set_defaults
from playshelf.sources.batches import KeyedTable
from playshelf.sources.folders import Folder
from playshelf.sources.scratch import materialize

BatchHandler = Callable[[str, DataFrame], None]

# Without a watermark, state grows with the data, so use RocksDB to keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame,
    folder: Folder,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with the name and DataFrame of each available micro-batch, then stop.

    Progress is checkpointed in ``folder``. On restart, Spark replays the unfinished batch under the same
    name, so a ``handler`` that is idempotent per batch name gives exactly-once output. It must evaluate the
    DataFrame even on replay, or Spark will not commit the batch's state.
    """
    set_defaults(stream.sparkSession, STATE_SETTINGS)
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (folder / "checkpoint").path)
        .foreachBatch(lambda batch_df, batch_id: handler(f"batch-{batch_id}", batch_df))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def process_staged_batches(
    stream: DataFrame, folder: Folder, handler: BatchHandler
) -> None:
    """Like :func:`process_available_batches`, but stage each batch so it has a known size and is cheap to reread."""

    def stage_and_process(batch_name: str, batch_df: DataFrame) -> None:
        with folder.staging() as staging:
            handler(batch_name, materialize(batch_df, staging / "rows"))

    process_available_batches(stream, folder, stage_and_process)


def upsert_aggregate_updates(
    aggregate: DataFrame, folder: Folder, table: KeyedTable
) -> None:
    """Run a streaming aggregation over the available data, upserting each batch's updated rows into ``table``."""

    def upsert_batch(batch_name: str, batch_df: DataFrame) -> None:
        if table.changes.has(batch_name):
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_name, batch_df)

    process_available_batches(aggregate, folder, upsert_batch, "update")
