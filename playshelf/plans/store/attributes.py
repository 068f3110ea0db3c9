"""Flatten the lists in each game's current document into tables: languages, labels, offers and age ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from playshelf.functions import json_text, lists, money
from playshelf.functions.scalars import integer
from playshelf.operators.joins import join_lookup
from playshelf.operators.ranking import first_per_key
from playshelf.plans.entities import current_documents
from playshelf.sources.dataset import Dataset

RATING_FIELDS = ["rating", "required_age", "descriptors"]


def extract_languages(details: DataFrame) -> DataFrame:
    """Extract each game's distinct languages in list order, flagging full audio if any occurrence is marked."""
    language_lists = current_documents(details).select(
        "appid", lists.split_language_list("supported_languages").alias("items")
    )
    parsed = language_lists.select(
        "appid",
        F.transform(
            F.filter("items", lambda item: item.contains("*")), lists.language_name
        ).alias("voiced"),
        F.transform("items", lists.language_name).alias("names"),
    )
    exploded_names = F.posexplode(F.array_remove(F.array_distinct("names"), "")).alias(
        "index", "language"
    )
    return parsed.select("appid", "voiced", exploded_names).select(
        "appid",
        "language",
        (F.col("index") + 1).alias("list_position"),
        F.array_contains("voiced", F.col("language")).alias("full_audio"),
    )


def _explode_labels(documents: DataFrame, key_col: str) -> DataFrame:
    """Explode genres and categories, dropping null ids. ``is_first`` flags an id's first occurrence in its list."""
    genres = lists.normalize_labels("genres")
    categories = lists.normalize_labels("categories")
    labels_by_kind = F.create_map(F.lit("genre"), genres, F.lit("category"), categories)
    label_lists = documents.select(
        key_col, F.explode(labels_by_kind).alias("kind", "labels")
    )
    elements = F.posexplode("labels").alias("index", "element")
    exploded = label_lists.select(
        key_col, "kind", F.col("labels.id").alias("ids"), elements
    )
    return exploded.filter(F.col("element.id").isNotNull()).select(
        key_col,
        "kind",
        F.col("element.id").alias("label_id"),
        F.col("element.description").alias("label"),
        (F.array_position("ids", F.col("element.id")) == F.col("index") + 1).alias(
            "is_first"
        ),
    )


def get_canonical_labels(details: DataFrame) -> DataFrame:
    """Return the description used by the most versions for each genre and category id, as translations are rarer."""
    labels = _explode_labels(
        details.select("version_id", "data.genres", "data.categories"), "version_id"
    )
    grouped_labels = labels.dropna(subset="label").groupBy("kind", "label_id", "label")
    label_counts = grouped_labels.agg(F.count_distinct("version_id").alias("votes"))
    most_frequent = first_per_key(
        label_counts, ["kind", "label_id"], [F.desc("votes"), "label"]
    )
    return most_frequent.select("kind", "label_id", F.col("label").alias("usual_label"))


def build_label_bridge(details: DataFrame) -> DataFrame:
    """Build the bridge table from games to genre and category ids, with the original and canonical labels."""
    game_label_rows = _explode_labels(current_documents(details), "appid").filter(
        "is_first"
    )
    bridge = join_lookup(
        game_label_rows, get_canonical_labels(details), ["kind", "label_id"]
    )
    return bridge.select("appid", "kind", "label_id", "label", "usual_label")


def extract_offers(details: DataFrame) -> DataFrame:
    """Extract each game's purchase options. A package offered by multiple games is a bundle."""
    package_groups = current_documents(details).select(
        "appid",
        money.fill_missing_currency("price_overview.currency").alias("currency"),
        F.posexplode("package_groups").alias("group_index", "group"),
    )
    offers = package_groups.select(
        "*", F.posexplode("group.subs").alias("offer_index", "offer")
    ).select(
        "appid",
        (F.col("group_index") + 1).alias("group_position"),
        (F.col("offer_index") + 1).alias("offer_position"),
        F.col("group.name").alias("group_name"),
        integer("offer.packageid").alias("package_id"),
        "currency",
        money.price_from_cents("offer.price_in_cents_with_discount").alias("price"),
    )
    package_sizes = offers.groupBy("package_id").agg(
        F.count_distinct("appid").alias("games_in_package")
    )
    return join_lookup(offers, package_sizes, "package_id").select(
        *offers.columns, "games_in_package"
    )


def _normalize_board_rating(board: StructField) -> Column:
    """Normalize one board's rating to the common schema, filling missing fields with null."""

    def get_field_or_null(name: str) -> Column:
        return (
            F.col("ratings")[board.name][name]
            if name in board.dataType.names
            else F.lit(None).cast("string")
        )

    fields = [get_field_or_null(name).alias(name) for name in RATING_FIELDS]
    return F.struct(F.lit(board.name).alias("board"), *fields)


def _parse_document_ratings() -> Column:
    """Parse ratings from the raw ``document`` into the common schema, including boards not declared in any schema."""

    def parse_rating(board: Column) -> Column:
        fields = [
            json_text.text_at(board["value"], name).alias(name)
            for name in RATING_FIELDS
        ]
        return F.struct(board["key"].alias("board"), *fields)

    ratings = json_text.value_at(
        json_text.parse(json_text.quote_numbers("document")), "data.ratings"
    )
    return F.transform(F.map_entries(json_text.object_fields(ratings)), parse_rating)


def extract_ratings(details: DataFrame) -> DataFrame:
    """Return one row per game and board that rated it, with the highest age required by any board or the store."""
    rating_data = F.struct(
        "data.store_appid",
        "data.required_age",
        "data.ratings",
        _parse_document_ratings().alias("written"),
    )
    documents = current_documents(details.withColumn("data", rating_data))
    boards = F.coalesce(
        "written",
        F.array(*map(_normalize_board_rating, documents.schema["ratings"].dataType)),
    )
    boards_with_rating = F.filter(boards, lambda board: F.trim(board["rating"]) != "")
    game_ratings = documents.select(
        "appid", "required_age", boards_with_rating.alias("boards")
    )
    strictest_age = F.greatest(
        integer("required_age"),
        F.array_max(F.transform("boards.required_age", integer)),
    )
    exploded = game_ratings.withColumn("strictest_age", strictest_age).select(
        "appid", "strictest_age", F.inline("boards")
    )
    return exploded.select(
        "appid",
        "board",
        F.lower(F.trim("rating")).alias("rating"),
        integer("required_age").alias("required_age"),
        lists.text_lines("descriptors").alias("descriptors"),
        "strictest_age",
    )


def game_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each game's language list so that games can be filtered by language.

    Returns one row per game and language, with its list position and whether it has full audio support.
    """
    return extract_languages(Dataset(spark, data_dir).details)


def game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map games to genre and category ids, and assign each id a canonical label.

    The store sometimes returns localized labels, which splits groups when aggregating by label. Returns one row per
    game, kind and id, with the game's original label and the most frequent label across versions.
    """
    return build_label_bridge(Dataset(spark, data_dir).details)


def package_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the purchase options on each store page into rows.

    Returns one row per game, group and offer, with its price and the number of games offering the same package. A
    count above one indicates a bundle.
    """
    return extract_offers(Dataset(spark, data_dir).details)


def age_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize age ratings from all boards to a common schema so that games can be filtered by age.

    Returns one row per game and board that rated it, with the board's descriptors and the highest age required for
    the game by any board or the store.
    """
    return extract_ratings(Dataset(spark, data_dir).details_with_documents)
