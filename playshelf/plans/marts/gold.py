"""Gold layer: the wide table and the five marts. The transformations take silver DataFrames.

The wide table repeats every playtime row for each genre and category of its game. It is written for
direct querying, but no mart reads it: each is built from the two silver tables, which avoids
exploding the rows only to deduplicate them again.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF
from playshelf.functions import money
from playshelf.functions.scalars import hundredths, latest_value, percent
from playshelf.functions.times import days_since
from playshelf.operators.joins import join_lookup, join_salted
from playshelf.operators.ranking import latest_with_ties
from playshelf.operators.totals import with_group_totals
from playshelf.plans.entities import HOLDING_KEY, find_hot_accounts
from playshelf.plans.marts.rates import with_price_brl
from playshelf.plans.marts.silver import clean_details, cast_playtime
from playshelf.plans.store.requirements import REQUIREMENT_LABELS
from playshelf.sources.dataset import Dataset
from playshelf.sources.fanout import ExplodedFrame
from playshelf.sources.lakehouse import Lakehouse, Table

BIGTABLE = Table(
    "gold",
    "bigtable",
    "Every playtime row with its game's details, once per genre and category",
)
DIM = Table("gold", "dim", "What describes each owned game")
PLAYTIME = Table(
    "gold",
    "playtime",
    "Each account's latest hours per played game, idle days and share of its time",
)
GENRES = Table("gold", "genres", "Games owned and hours played per account and genre")
CATEGORIES = Table(
    "gold", "categories", "Games owned and hours played per account and category"
)
PRICES = Table("gold", "prices", "Each owned game's price, converted to BRL")

STOREFRONT_COLUMNS = ["publishers", "required_age", "website", "short_description"]
LABEL_COLUMNS = [
    "id_genres",
    "description_genres",
    "id_categories",
    "description_categories",
]


def _select_game_attributes(details: DataFrame, *columns: str) -> DataFrame:
    return details.select(F.col("store_appid").alias("appid"), *columns).distinct()


def _join_to_owned_games(playtime: DataFrame, games: DataFrame) -> DataFrame:
    return playtime.select("appid").distinct().join(games, "appid", "left")


def build_wide_table(playtime: DataFrame, details: DataFrame) -> ExplodedFrame:
    """Left join each playtime row to its game's detail rows. Games without a document get null details.

    Labels are joined as one array per game and exploded only on write or when ``rows()`` is called.
    """
    games = details.groupBy(*details.drop(*LABEL_COLUMNS).columns).agg(
        F.collect_list(F.struct(*LABEL_COLUMNS)).alias("labels")
    )
    columns = [
        *HOLDING_KEY,
        "name",
        "type",
        "playtime_forever",
        "rtime_last_played",
        "header_image",
        "is_free",
        *STOREFRONT_COLUMNS,
        *LABEL_COLUMNS,
        "languages",
        *REQUIREMENT_LABELS,
        "currency",
        "price",
    ]
    joined = join_salted(
        playtime, games.withColumnRenamed("store_appid", "appid"), "appid", "_first"
    )
    return ExplodedFrame(
        joined,
        "labels",
        columns,
        first="_first",
        shared=games.drop("store_appid", "labels").columns,
    )


def build_game_dimension(playtime: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row of descriptive attributes per owned game."""
    attributes = _select_game_attributes(
        details,
        "name",
        "type",
        "header_image",
        *STOREFRONT_COLUMNS,
        "languages",
        *REQUIREMENT_LABELS,
    )
    return _join_to_owned_games(playtime, attributes)


def is_valid_play() -> Column:
    """Check that a silver playtime row has a game id, positive playtime and a last-played timestamp."""
    return (
        F.col("appid").isNotNull()
        & (F.col("playtime_forever") > 0)
        & F.col("rtime_last_played").isNotNull()
    )


def with_idle_days_and_share(
    latest: DataFrame, as_of: Column, hot: bool, per: Sequence[str] = ()
) -> DataFrame:
    """Add the days since last play and each row's percentage of the account's hours within each ``per`` group."""
    hours = hundredths("playtime_forever")
    return with_group_totals(
        latest, [*per, "account_id"], hot=hot, account_hours=F.sum(hours)
    ).select(
        *latest.columns,
        days_since("rtime_last_played", as_of).alias("time_without_play"),
        percent(hours, "account_hours").alias("proporcao_tempo"),
    )


def get_latest_playtime(playtime: DataFrame, as_of: date) -> DataFrame:
    """Return the latest hours, idle days and share of the account's hours per account and played game.

    Rows that tie on the latest timestamp but differ in hours are all kept.
    """

    def build_mart(plays: DataFrame, hot: bool) -> DataFrame:
        return with_idle_days_and_share(
            latest_with_ties(plays, HOLDING_KEY, "rtime_last_played"), F.lit(as_of), hot
        )

    return find_hot_accounts(playtime).apply(
        build_mart, playtime.filter(is_valid_play())
    )


def get_latest_hours(playtime: DataFrame) -> DataFrame:
    """Return one row per account and game, with the latest hours in ``hundredths`` (null if unplayed)."""
    readings = playtime.dropna(subset="appid").select(
        *HOLDING_KEY,
        F.unix_seconds("rtime_last_played").alias("played_at"),
        F.when(is_valid_play(), hundredths("playtime_forever")).alias("hundredths"),
    )
    return readings.groupBy(*HOLDING_KEY).agg(
        latest_value("played_at", "hundredths").alias("hundredths")
    )


def aggregate_by_label(
    holdings: DataFrame, details: DataFrame, kind: str, list_games: bool = True
) -> DataFrame:
    """Count owned games and sum their hours per account and label. ``kind`` is ``genres`` or ``categories``.

    ``holdings`` is the output of :func:`get_latest_hours`, so ``appids`` is bounded by the account's library size.
    If ``list_games`` is false, that array is omitted and every row has a fixed size.
    """
    labelled_holdings = join_lookup(
        holdings,
        _select_game_attributes(details, f"id_{kind}", f"description_{kind}"),
        "appid",
    )
    totals = labelled_holdings.groupBy(
        "account_id", F.col(f"description_{kind}").alias(kind)
    ).agg(
        F.count("*").alias("qtd_games"),
        (F.sum("hundredths") / 100).alias("playtime_total"),
        F.sort_array(F.collect_list("appid")).alias("appids"),
    )
    return totals if list_games else totals.drop("appids")


def _nullify_imputed_values(prices: DataFrame) -> DataFrame:
    """Set imputed values to null: the price of a paid game with no listed price, and the rate of an unquoted currency."""
    is_free = F.col("is_free")
    has_price = is_free | (F.col("currency") != money.NO_CURRENCY)
    has_rate = F.col("quoted_at").isNotNull() | F.col("currency").isin(
        money.BASE_CURRENCY, money.NO_CURRENCY
    )
    conditions = {
        "price": has_price,
        "rate": has_rate,
        "price_brl": is_free | (has_price & has_rate),
    }
    return prices.withColumns(
        {name: F.when(is_known, F.col(name)) for name, is_known in conditions.items()}
    )


def convert_owned_game_prices(
    playtime: DataFrame, details: DataFrame, quotes: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each owned game's price in its original currency and in BRL. Zero-priced games are marked as free."""
    prices = with_price_brl(
        _select_game_attributes(details, "currency", "price", "is_free"), quotes
    )
    return _join_to_owned_games(
        playtime, _nullify_imputed_values(prices) if strict else prices
    ).select(
        "currency",
        "appid",
        "price",
        F.when(F.col("price") == 0, True).otherwise(F.col("is_free")).alias("is_free"),
        F.col("rate").cast("double"),
        F.col("price_brl").cast("double"),
    )


def _build_silver(data: Dataset) -> tuple[DataFrame, DataFrame]:
    return cast_playtime(data.playtime), clean_details(data.details)


def gold_bigtable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the denormalized wide table, so playtime and game details can be queried without a join.

    A playtime row appears once per genre and category of its game, so summing hours directly overcounts them. A game
    without a document keeps its rows, with null details. Returns the written table.
    """
    return Lakehouse.at(spark, out_dir).replace(
        BIGTABLE, build_wide_table(*_build_silver(Dataset(spark, data_dir)))
    )


def gold_dim(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension table of owned games.

    Dashboards join it to the other marts on ``appid``. A game without a document has only its id, and all unparseable
    ids collapse into one null row. Returns the written table.
    """
    return Lakehouse.at(spark, out_dir).replace(
        DIM, build_game_dimension(*_build_silver(Dataset(spark, data_dir)))
    )


def gold_playtime(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild the mart of each account's playtime by game.

    Returns the latest row per account and played game; ties with different hours are all kept.
    ``time_without_play`` is the number of days from the last play to ``as_of``, and ``proporcao_tempo`` is the game's
    percentage of the account's hours.
    """
    mart = get_latest_playtime(cast_playtime(Dataset(spark, data_dir).playtime), as_of)
    return Lakehouse.at(spark, out_dir).replace(PLAYTIME, mart)


def gold_genres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_games: bool = True,
) -> DataFrame:
    """Rebuild the mart of each account's games and hours by genre.

    A game counts in full under each of its genres, and under null if it has none. Returns a row per account and
    label: ``qtd_games`` owned, their ``playtime_total`` in hours, and their ``appids``.
    """
    playtime, details = _build_silver(Dataset(spark, data_dir))
    mart = aggregate_by_label(get_latest_hours(playtime), details, "genres", list_games)
    return Lakehouse.at(spark, out_dir).replace(GENRES, mart)


def gold_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_games: bool = True,
) -> DataFrame:
    """Rebuild the mart of each account's games and hours by category.

    A game counts in full under each of its categories, and under null if it has none. Returns a row per account and
    label: ``qtd_games`` owned, their ``playtime_total`` in hours, and their ``appids``.
    """
    playtime, details = _build_silver(Dataset(spark, data_dir))
    mart = aggregate_by_label(
        get_latest_hours(playtime), details, "categories", list_games
    )
    return Lakehouse.at(spark, out_dir).replace(CATEGORIES, mart)


def gold_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild the mart of owned game prices, in their original currency and in BRL.

    A common currency makes libraries comparable. A game with no listed price counts as free, and the rate of an
    unquoted currency defaults to 1; with ``strict``, both are null instead. A game without a document has only its id.
    Returns the written table, with a row per game.
    """
    data = Dataset(spark, data_dir)
    return Lakehouse.at(spark, out_dir).replace(
        PRICES,
        convert_owned_game_prices(*_build_silver(data), data.rate_quotes, strict),
    )
