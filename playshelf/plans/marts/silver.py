"""Silver layer: typed and cleaned bronze data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import lists, money
from playshelf.functions.scalars import boolean, integer
from playshelf.functions.times import minutes_to_hours
from playshelf.plans.entities import current_documents
from playshelf.plans.store.requirements import (
    REQUIREMENT_LABELS,
    with_requirement_fields,
)
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.lakehouse import Lakehouse, Table

PLAYTIME = Table(
    "silver",
    "playtime",
    "Every playtime row, typed: game, hours so far and time of last play",
)
DETAILS = Table(
    "silver",
    "details",
    "Each game's current store document, cleaned, once per genre and category",
)


def cast_playtime(playtime: DataFrame, *extra_columns: Column) -> DataFrame:
    """Cast bronze playtime to a numeric game id, hours and a timestamp. Malformed values become null; no row is dropped."""
    return playtime.select(
        "account_id",
        integer("appid").alias("appid"),
        minutes_to_hours(integer("playtime_forever")).alias("playtime_forever"),
        F.timestamp_seconds(integer("rtime_last_played")).alias("rtime_last_played"),
        *extra_columns,
    )


def price_columns() -> list[Column]:
    """Return a document's ``currency`` and ``price`` columns, defaulting to the no-currency sentinel and 0."""
    return [
        money.fill_missing_currency("price_overview.currency").alias("currency"),
        F.coalesce(money.price_from_cents("price_overview.final"), F.lit(0.0)).alias(
            "price"
        ),
    ]


def clean_details(details: DataFrame) -> DataFrame:
    """Flatten and clean each game's current document into one row per genre and category combination.

    Cleaning runs once per game; the two label arrays are exploded last, without a join.
    """
    documents = with_requirement_fields(
        repartition_for_parsing(current_documents(details)), "pc_requirements.minimum"
    )
    games = documents.select(
        F.col("appid").alias("store_appid"),
        "name",
        "type",
        "header_image",
        boolean("is_free").alias("is_free"),
        lists.first_trimmed_element("publishers").alias("publishers"),
        integer("required_age").alias("required_age"),
        "website",
        "short_description",
        *REQUIREMENT_LABELS,
        "genres",
        "categories",
        lists.languages("supported_languages").alias("languages"),
        *price_columns(),
    )
    return _explode_labels(_explode_labels(games, "genres"), "categories")


def _explode_labels(games: DataFrame, kind: str) -> DataFrame:
    """Explode a label array into ``id_<kind>`` and ``description_<kind>``, with one row per distinct label."""
    label = F.inline_outer(F.array_distinct(lists.normalize_labels(kind))).alias(
        f"id_{kind}", f"description_{kind}"
    )
    return games.select(*[label if name == kind else name for name in games.columns])


def silver_playtime(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the playtime table, casting strings to numbers and timestamps.

    Minutes are converted to hours with two decimal places. Every bronze row is kept, and malformed values become
    null. Returns the written table.
    """
    return Lakehouse.at(spark, out_dir).replace(
        PLAYTIME, cast_playtime(Dataset(spark, data_dir).playtime)
    )


def silver_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the flattened table of current store documents.

    Requirements are extracted from HTML, languages are split into an array and prices are converted to amounts, so
    marts need no further parsing. Returns the written table, with a row per game, genre and category.
    """
    return Lakehouse.at(spark, out_dir).replace(
        DETAILS, clean_details(Dataset(spark, data_dir).details)
    )
