"""Parse and land store documents, the per-game JSON returned by the store API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import json_text
from playshelf.functions.scalars import boolean
from playshelf.operators.nested import with_non_null_column
from playshelf.sources import schemas
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.lakehouse import Lakehouse
from playshelf.sources.landing import filter_json_files


def _extract_document_json(reply: Column) -> Column:
    return json_text.object_or_null(json_text.sole_member(reply))


def parse_reply_document(body_col: str) -> Column:
    """Parse the document in a store response as a variant, or null if the response is failed, truncated or empty."""
    return _extract_document_json(json_text.parse(body_col))


def extract_documents(responses: DataFrame) -> DataFrame:
    """Extract one document file per valid store response, named after the requested ``appid``."""
    return with_non_null_column(
        responses, "content", json_text.extract_json("body", _extract_document_json)
    ).select(
        F.concat("appid", F.lit(".json")).alias("file_name"),
        F.col("fetched_at").alias("modified_at"),
        "content",
        "reply_id",
    )


def parse_valid_documents(files: DataFrame) -> DataFrame:
    """Keep document files that contain a JSON object and add it as the variant column ``parsed``."""
    return with_non_null_column(
        filter_json_files(files),
        "parsed",
        json_text.parse_object(json_text.quote_numbers("content")),
    )


def bronze_documents(
    files: DataFrame,
    version_id: Column,
    ingested_at: Column,
    id_field: str = schemas.GAME_ID,
) -> DataFrame:
    """Convert document files to bronze rows. ``id_field`` is the game ID field within ``data``.

    A field that does not match its declared type becomes null in ``data`` without affecting other fields.
    The raw JSON in ``document`` preserves these values, along with any undeclared fields.
    """
    typed = parse_valid_documents(files).withColumn(
        "declared", F.col("parsed").try_cast(schemas.STORE_DOCUMENT)
    )
    if id_field != schemas.GAME_ID:
        game_id = json_text.text_at("parsed", f"data.{id_field}")
        typed = typed.withColumn(
            "declared", F.col("declared").withField(f"data.{schemas.GAME_ID}", game_id)
        )
    return typed.select(
        version_id.alias("version_id"),
        ingested_at.alias("ingested_at"),
        "declared.*",
        "file_name",
        "modified_at",
        F.col("content").alias("document"),
    )


def with_game_fields(files: DataFrame, id_field: str) -> DataFrame:
    """Add the success flag, game ID, name and final price parsed from each document."""
    return files.withColumn(
        "parsed", json_text.parse(json_text.quote_numbers("content"))
    ).withColumns(
        {
            "success": boolean(json_text.text_at("parsed", "success")),
            "store_appid": json_text.text_at("parsed", f"data.{id_field}"),
            "name": json_text.text_at("parsed", "data.name"),
            "price_final": json_text.text_at("parsed", "data.price_overview.final"),
        }
    )


def land_documents(
    lake: Lakehouse, responses: DataFrame, id_field: str = schemas.GAME_ID
) -> None:
    """Write documents from unprocessed store responses to the landing folder."""
    lake.documents.land(
        responses,
        lambda unprocessed: extract_documents(repartition_for_parsing(unprocessed)),
        lambda files: with_game_fields(files, id_field),
    )


def land_detail_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    id_field: str = schemas.GAME_ID,
) -> DataFrame:
    """Land the latest store response for each game as a JSON document.

    A response reporting an unavailable page overwrites a valid document; unparseable responses are ignored. Returns
    one row per document with its source response and the game's name, price and ID (read from ``id_field``).
    """
    lake = Lakehouse.at(spark, out_dir)
    land_documents(lake, Dataset(spark, data_dir).detail_replies, id_field)
    return lake.documents.manifest().select(
        "file_name", "reply_id", "success", "store_appid", "name", "price_final"
    )
