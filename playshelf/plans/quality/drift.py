"""Detect schema drift between landed files and the declared bronze schemas."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playshelf.operators.nested import schema_paths
from playshelf.plans.loading.snapshots import snapshot_records
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.lakehouse import Lakehouse, Table
from playshelf.sources.landing import deduplicate_json_files
from playshelf.sources.schemas import RECORD_FIELDS

ALL_PLAYTIME = Table(
    "bronze",
    "playtime_all_fields",
    "Stored and landed playtime with every field either of them has",
)


def union_with_drift(playtime: DataFrame, files: DataFrame) -> DataFrame:
    """Union bronze rows and snapshot records by column name. Only snapshot records have a ``modified_at``.

    All undeclared fields go into the ``extra_fields`` map, regardless of their names or number.
    """
    records = snapshot_records(
        repartition_for_parsing(deduplicate_json_files(files))
    ).drop("position")
    return playtime.unionByName(records, allowMissingColumns=True)


def _field_usage_aggregates(value: Column) -> list[Column]:
    landed_at = F.when(value.isNotNull(), F.col("modified_at"))
    return [
        (F.count(value) - F.count(landed_at)).alias("bronze_rows"),
        F.count(landed_at).alias("file_rows"),
        F.min(landed_at).alias("first_seen_at"),
    ]


def profile_fields(combined: DataFrame) -> DataFrame:
    """Return each field's non-null count per source and the time it was first populated in a file."""
    field_stats = [
        F.struct(F.lit(name).alias("field_name"), *_field_usage_aggregates(F.col(name)))
        for name in RECORD_FIELDS
    ]
    declared_stats = combined.agg(F.array(*field_stats).alias("usages")).select(
        F.inline("usages")
    )
    extra_fields = combined.select(
        "modified_at", F.explode("extra_fields").alias("field_name", "value")
    )
    profile = declared_stats.unionByName(
        extra_fields.groupBy("field_name").agg(*_field_usage_aggregates(F.col("value")))
    )
    is_new = ~F.col("field_name").isin(RECORD_FIELDS)
    return profile.select(
        "field_name",
        is_new.alias("is_new"),
        "bronze_rows",
        "file_rows",
        "first_seen_at",
    )


def count_json_paths(df: DataFrame) -> DataFrame:
    """Count the JSON objects in ``content`` that contain each (path, JSON type) pair.

    Spark's built-in functions cannot traverse arbitrary nesting, so each task traverses its documents and emits only
    partial counts. The traversal is a closure, so executors do not need this package installed.
    """
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def iter_typed_paths(text: str) -> Iterator[tuple[str, str]]:
        try:
            document = json.loads(text, parse_int=float, parse_constant=reject_constant)
        except (ValueError, RecursionError):
            return
        stack = list(document.items()) if isinstance(document, dict) else []
        while stack:
            path, value = stack.pop()
            yield path, type_names[type(value)]
            if isinstance(value, dict):
                stack += [(f"{path}.{name}", member) for name, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]

    def count_batch_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(
                typed_path
                for text in batch["content"]
                for typed_path in set(iter_typed_paths(text.as_py()))
            )
            rows = [
                {
                    "path": path.encode(errors="replace").decode(),
                    "json_type": json_type,
                    "documents": document_count,
                }
                for (path, json_type), document_count in counts.items()
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    partial_counts = df.select("content").mapInArrow(
        count_batch_paths, "path string, json_type string, documents bigint"
    )
    return partial_counts.groupBy("path", "json_type").agg(
        F.sum("documents").alias("documents")
    )


def detect_document_drift(files: DataFrame, bronze_schema: StructType) -> DataFrame:
    """Return every path and JSON type in the landed documents, flagging whether the path is in the bronze schema."""
    in_bronze = F.array_contains(
        F.split(F.lit("\n".join(dict(schema_paths(bronze_schema)))), "\n"),
        F.col("path"),
    )
    return count_json_paths(deduplicate_json_files(files)).withColumn(
        "in_bronze", in_bronze
    )


def playtime_drift_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the union of bronze and landed playtime to one table, preserving all fields from both.

    The service adds fields without notice, and a fixed schema would drop them. Returns one row per field: whether it
    is new, its non-null count per source, and when it was first populated in a file.
    """
    data = Dataset(spark, data_dir)
    combined = union_with_drift(data.playtime, data.snapshot_files)
    return profile_fields(Lakehouse.at(spark, out_dir).replace(ALL_PLAYTIME, combined))


def details_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the structure of landed store documents with the bronze schema.

    Returns one row per JSON path and type, at any depth, with its document count and whether the path is in bronze.
    A path that has multiple types or is missing from bronze needs a schema change.
    """
    data = Dataset(spark, data_dir)
    return detect_document_drift(
        data.detail_files, data.as_stored("bronze_details").schema
    )
