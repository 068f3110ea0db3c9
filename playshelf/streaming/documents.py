"""Track the latest successful document for each store file as files are overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import json_text
from playshelf.plans.loading.documents import parse_valid_documents
from playshelf.sources.batches import KeyedTable
from playshelf.sources.dataset import BATCH_BYTES, StreamingDataset
from playshelf.sources.folders import Folder
from playshelf.sources.scratch import resolve_output_folder
from playshelf.streaming.feeds import upsert_aggregate_updates

PAGES_SCHEMA = (
    "file_name string, last_write_at timestamp, available boolean, "
    "good_at timestamp, name string, currency string, price_final string"
)


def pages_table(folder: Folder) -> KeyedTable:
    """Return the table holding the current state of each store page."""
    return KeyedTable(folder / "pages", PAGES_SCHEMA, ["file_name"])


def consume_document_writes(writes: DataFrame, folder: Folder) -> None:
    """Upsert the pages affected by each batch of writes. Only max aggregates are used, so order does not matter."""
    page = F.struct(
        F.col("modified_at").alias("good_at"),
        json_text.text_at("parsed", "data.name").alias("name"),
        json_text.text_at("parsed", "data.price_overview.currency").alias("currency"),
        json_text.text_at("parsed", "data.price_overview.final").alias("price_final"),
    )
    latest = (
        parse_valid_documents(writes)
        .select(
            "file_name",
            "modified_at",
            F.when(json_text.is_true_at("parsed", "success"), page).alias("page"),
        )
        .groupBy("file_name")
        .agg(F.max("modified_at").alias("last_write_at"), F.max("page").alias("page"))
    )
    is_available = (
        F.col("last_write_at").eqNullSafe(F.col("page.good_at")).alias("available")
    )
    pages = latest.select("file_name", "last_write_at", is_available, "page.*")
    upsert_aggregate_updates(pages, folder, pages_table(folder))


def stream_current_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream document file writes into a table of each store page's latest state.

    A delisted page keeps the name and price from its last successful document and is marked as not ``available``.
    Writes may arrive in any order. Returns the table, with one row per file.
    """
    folder = resolve_output_folder(spark, out_dir) / "streams" / "documents"
    consume_document_writes(
        StreamingDataset(spark, data_dir, batch_bytes).detail_files, folder
    )
    return pages_table(folder).read()
