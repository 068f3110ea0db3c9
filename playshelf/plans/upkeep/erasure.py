"""Write copies of the tables that hold personal data, excluding accounts that have become private."""

import hashlib
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import json_text
from playshelf.functions.scalars import bind
from playshelf.operators.joins import join_lookup
from playshelf.operators.nested import with_non_null_column
from playshelf.operators.ranking import latest_per_key
from playshelf.session import run_concurrently
from playshelf.sources import schemas
from playshelf.sources.batches import BatchFolder
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.progress import compute_monthly_fingerprints
from playshelf.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)

# Tables that contain account IDs, mapped to (declared schema, timestamp column, row count column in the report).
PERSONAL_TABLES = {
    "library_replies": (schemas.LIBRARY_REPLIES, "fetched_at", "replies_left"),
    "snapshot_files": (schemas.SNAPSHOT_FILES, "modified_at", "files_left"),
    "bronze_playtime": (schemas.BRONZE_PLAYTIME, "ingested_at", "playtime_left"),
}


def find_private_accounts(replies: DataFrame) -> DataFrame:
    """Return accounts whose latest conclusive reply is an empty response (private), not a games list (public)."""
    is_private = bind(
        json_text.value_at(json_text.parse("body"), "response"),
        lambda response: F.when(
            F.size(json_text.object_fields(response)) == 0, True
        ).when(
            json_text.elements(json_text.value_at(response, "games")).isNotNull(), False
        ),
    )
    classified = with_non_null_column(
        repartition_for_parsing(replies), "is_private", is_private
    )
    return (
        latest_per_key(classified, ["account_id"], ["fetched_at", "reply_id"])
        .filter("is_private")
        .select("account_id")
    )


def _count_rows_by_account(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows per account in each table, returning one count column per key of ``tables``."""
    tagged_dfs = [
        df.select("account_id", F.lit(name).alias("table"))
        for name, df in tables.items()
    ]
    counts = [F.count_if(F.col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).groupBy("account_id").agg(*counts)


def erase_private_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write copies of the replies, snapshots and playtime that exclude accounts that have become private.

    The accounts and their row counts are recorded first. Each copy is filtered before it is written, so its files never
    contain their rows, and is published only once complete. The inputs are not modified. If they have grown, a run
    writes new copies and logs a warning for each outdated one, so that the operator can delete it.

    Returns one row per account with the ``erased`` flag, ``rows_removed``, and its row count in each copy.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir) / "erasure"
    inputs, outputs, fingerprints = {}, {}, []
    for name, (schema, timestamp_column, count_column) in PERSONAL_TABLES.items():
        inputs[count_column] = dataset.with_undeclared_columns(name, schema)
        outputs[count_column] = BatchFolder(folder / name, inputs[count_column].schema)
        fingerprints.append(
            compute_monthly_fingerprints(
                dataset.location(name), timestamp_column, folder / "census" / name
            )
        )
    batch = hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:16]

    audit_table = BatchFolder(
        folder / "erased_accounts", "account_id bigint, rows_removed bigint"
    )
    private_counts = _count_rows_by_account(inputs).join(
        find_private_accounts(dataset.library_replies), "account_id"
    )
    audit_table.append(
        batch,
        private_counts.select(
            "account_id", sum(map(F.col, inputs)).alias("rows_removed")
        ),
    )
    erased = audit_table.read_batch(batch)

    def write_filtered_copy(count_column: str) -> None:
        retained = join_lookup(inputs[count_column], erased, "account_id", "left_anti")
        outputs[count_column].append(
            batch, retained.select(*inputs[count_column].columns)
        )
        for name, batch_folder in outputs[count_column].batches().items():
            if name != batch:
                log.warning(
                    "%s is replaced and may hold rows of erased accounts; remove it",
                    batch_folder.uri,
                )

    run_concurrently(spark, write_filtered_copy, outputs)
    remaining_counts = _count_rows_by_account(
        {
            count_column: table.read_batch(batch)
            for count_column, table in outputs.items()
        }
    )
    accounts = (
        erased.withColumn("erased", F.lit(True))
        .join(remaining_counts, "account_id", "full")
        .fillna(0)
        .fillna(False)
    )
    return accounts.select("account_id", "erased", "rows_removed", *outputs)
