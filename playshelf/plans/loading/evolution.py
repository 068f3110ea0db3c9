"""Schema evolution for bronze: query ingested fields that are not in the declared schemas.

Ingestion stores undeclared fields as JSON alongside the declared columns, so new fields and type changes cannot
break a table or force a file rewrite. This module exposes them as nested fields of a single variant column.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playshelf.functions import json_text
from playshelf.operators.nested import schema_paths, with_non_null_column
from playshelf.plans.loading.ingest import (
    ingest_document_writes,
    ingest_snapshot_files,
    bootstrap_from_history,
)
from playshelf.session import run_concurrently
from playshelf.sources import schemas
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse


def read_evolved_playtime(lake: Lakehouse) -> DataFrame:
    """Read bronze playtime with a ``fields`` variant column, which is null for rows without undeclared fields."""
    fields_json = F.when(
        F.size("extra_fields") > 0,
        F.coalesce("nested_record", F.to_json("extra_fields")),
    )
    return (
        lake.playtime.read()
        .withColumn("fields", json_text.parse(fields_json))
        .drop("extra_fields", "nested_record")
    )


def read_evolved_details(lake: Lakehouse) -> DataFrame:
    """Read bronze details with a ``fields`` variant column, which is null for versions not ingested from files."""
    fields = json_text.parse(json_text.quote_numbers("document"))
    return lake.details.read().withColumn("fields", fields).drop("document")


def field(path: str) -> Column:
    """Extract a path such as ``data.ratings.cero.rating`` from ``fields`` as a string, or null if it is missing."""
    return json_text.text_at("fields", path)


def extract_undeclared_fields(df: DataFrame, declared_schema: StructType) -> DataFrame:
    """Explode ``fields`` into one ``path`` and ``value`` row per undeclared leaf, keeping the other columns.

    Values nested under a declared string field count as declared. Spark's built-in functions cannot traverse to an
    arbitrary depth, so each task traverses its rows in Python. The traversal is a closure, so executors do not need
    this package installed.
    """
    is_text_by_path = {
        path: data_type == schemas.TEXT
        for path, data_type in schema_paths(declared_schema)
    }

    def iter_undeclared_leaves(text: str) -> Iterator[tuple[str, str]]:
        stack = list(json.loads(text, parse_int=str, parse_float=str).items())
        while stack:
            path, value = stack.pop()
            if value is None or is_text_by_path.get(path):
                continue
            if isinstance(value, dict):
                stack += [(f"{path}.{name}", member) for name, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]
            elif path not in is_text_by_path:
                yield path, json.dumps(value) if isinstance(value, bool) else value

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if leaves := [
                (i, *leaf)
                for i, text in enumerate(batch["fields"])
                for leaf in iter_undeclared_leaves(text.as_py())
            ]:
                row_indices, paths, values = map(pa.array, zip(*leaves))
                parent_rows = batch.drop_columns("fields").take(row_indices)
                yield parent_rows.append_column("path", paths).append_column(
                    "value", values
                )

    output_schema = schemas.add_fields(
        df.drop("fields").schema.toNullable(), path=schemas.TEXT, value=schemas.TEXT
    )
    return with_non_null_column(df, "fields", F.to_json("fields")).mapInArrow(
        explode_batches, output_schema
    )


def evolve_bronze_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    id_field: str = schemas.GAME_ID,
) -> DataFrame:
    """Ingest both landing folders and report every bronze value that is outside the declared schemas.

    The upstream APIs add fields without notice, and all are preserved, however rare. Returns one row per undeclared
    string, number or boolean, with its table, file, game, ``path`` and raw ``value``.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, out_dir)

    def get_declared_schema(table_name: str, default_schema: StructType) -> StructType:
        return (
            data.as_stored(table_name).schema
            if data.has(table_name)
            else default_schema
        )

    def evolve_playtime() -> DataFrame:
        bootstrap_from_history(lake.playtime, data, "bronze_playtime")
        ingest_snapshot_files(data.snapshot_files, lake.playtime)
        table_name = F.lit("playtime").alias("table_name")
        rows = read_evolved_playtime(lake).select(
            table_name, "account_id", "file_name", "modified_at", "appid", "fields"
        )
        return extract_undeclared_fields(
            rows, get_declared_schema("bronze_playtime", schemas.BRONZE_PLAYTIME)
        )

    def evolve_details() -> DataFrame:
        ingest_document_writes(data.detail_files, lake.details, id_field)
        table_name = F.lit("details").alias("table_name")
        null_account_id = F.lit(None).cast("bigint").alias("account_id")
        appid = F.col(f"data.{schemas.GAME_ID}").alias("appid")
        rows = read_evolved_details(lake).select(
            table_name, null_account_id, "file_name", "modified_at", appid, "fields"
        )
        return extract_undeclared_fields(
            rows, get_declared_schema("bronze_details", schemas.BRONZE_DETAILS)
        )

    return DataFrame.unionByName(
        *run_concurrently(
            spark, lambda evolve: evolve(), [evolve_playtime, evolve_details]
        )
    )
