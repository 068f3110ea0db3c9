"""Convert store documents to plain text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.markup import visible_text
from playshelf.functions.scalars import empty_to_null
from playshelf.operators.nested import struct_fields_as_strings
from playshelf.sources.dataset import Dataset, repartition_for_parsing


def flatten_documents(details: DataFrame) -> DataFrame:
    """Flatten each version's ``data`` struct into one string column per field in the input schema."""
    fields = struct_fields_as_strings(details, "data")
    return details.select(
        "version_id", *[column.alias(name) for name, column in fields.items()]
    )


def extract_plain_descriptions(details: DataFrame) -> DataFrame:
    """Extract the full visible text of each version's description, with its character count."""
    descriptions = details.select(
        "version_id",
        visible_text(empty_to_null("data.detailed_description")).alias("plain_text"),
    )
    return descriptions.distinct().withColumn("char_count", F.length("plain_text"))


def flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten store documents into string columns for tools that do not support nested types.

    Columns are derived from the stored schema, so new fields need no code change. Arrays and structs are serialized
    as JSON. Returns one row per bronze row.
    """
    return flatten_documents(Dataset(spark, data_dir).as_stored("bronze_details"))


def description_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert HTML store descriptions to plain text for search and text models.

    Strips tags, scripts and comments, decodes entities and collapses whitespace, without truncating. Returns one row
    per version, with the text and its character count.
    """
    return extract_plain_descriptions(
        repartition_for_parsing(Dataset(spark, data_dir).details)
    )
