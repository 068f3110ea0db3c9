"""Purchase recommendations based on system requirements, cost per hour and bundle savings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import money
from playshelf.functions.scalars import boolean, integer
from playshelf.operators import running
from playshelf.operators.ranking import first_per_key
from playshelf.plans.charts import top_unowned_games, with_chart_rank
from playshelf.plans.entities import explode_by_genre, current_documents, holdings
from playshelf.plans.marts.rates import with_current_rate
from playshelf.plans.spending.value import get_current_prices
from playshelf.plans.store.attributes import extract_offers
from playshelf.plans.store.requirements import (
    load_documents_for_parsing,
    check_size_fit,
)
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize


def estimate_cost_per_hour(
    owned_games: DataFrame, prices: DataFrame, min_owners: int
) -> DataFrame:
    """Divide each paid, played game's price by its mean hours per owner, including owners with no playtime."""
    games = owned_games.groupBy("appid").agg(
        F.count("*").alias("owners"), F.sum("minutes").alias("minutes")
    )
    eligible = games.filter((F.col("owners") >= min_owners) & (F.col("minutes") > 0))
    price = F.col("price_brl").cast("double")
    hours = F.col("minutes") / (60 * F.col("owners"))
    return eligible.join(prices.filter("price_brl > 0"), "appid").select(
        "appid",
        price.alias("price_brl"),
        hours.alias("expected_hours"),
        (price / hours).alias("brl_per_hour"),
    )


def get_favourite_genres(owned_games: DataFrame, details: DataFrame) -> DataFrame:
    """Return each account's most played genre and its ``owned`` game count, breaking ties by lowest genre ID."""
    by_genre = (
        explode_by_genre(owned_games, details)
        .dropna(subset="genre_id")
        .groupBy("account_id", "genre_id")
    )
    played = by_genre.agg(
        F.count("*").alias("owned"), F.sum("minutes").alias("minutes")
    ).filter("minutes > 0")
    return first_per_key(played, ["account_id"], [F.desc("minutes"), "genre_id"])


def build_shortlists(
    owned_games: DataFrame, details: DataFrame, costs: DataFrame, top_n: int
) -> DataFrame:
    """Select from ``costs`` the ``top_n`` cheapest unowned games per hour in each account's favourite genre."""
    cost_bucket = running.log_bucket(F.col("brl_per_hour") * 100)
    ranked = with_chart_rank(
        materialize(explode_by_genre(costs, details)),
        "genre_id",
        ["brl_per_hour", "appid"],
        cost_bucket,
    )
    top_games = top_unowned_games(
        owned_games,
        get_favourite_genres(owned_games, details),
        ranked,
        "genre_id",
        top_n,
    )
    return top_games.select(
        "account_id",
        "place",
        "appid",
        "genre_id",
        "price_brl",
        "expected_hours",
        "brl_per_hour",
    )


def compare_bundle_prices(details: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare each multi-game package's lowest BRL price with the sum of its games' individual prices."""
    offers = with_current_rate(
        extract_offers(details).dropna(subset="package_id"), quotes
    )
    # Offers on a store page without a price have no currency, so they cannot be compared.
    offer_brl = F.when(
        F.col("currency") != money.NO_CURRENCY, money.convert_price("price", "rate")
    )
    members = offers.groupBy("package_id", "appid").agg(
        F.min(offer_brl).alias("offer_brl")
    )
    has_listed_price = (
        F.col("price_overview.currency").isNotNull()
        & integer("price_overview.final").isNotNull()
    )
    is_priced = (has_listed_price | boolean("is_free").eqNullSafe(True)).alias(
        "is_priced"
    )
    prices = get_current_prices(details, quotes).join(
        current_documents(details).select("appid", is_priced), "appid"
    )
    bundle_price = F.min("offer_brl")
    separate_price = F.when(F.bool_and("is_priced"), F.sum("price_brl"))
    packages = members.join(prices, "appid").groupBy("package_id")
    return packages.agg(
        F.count("*").alias("games"),
        F.count_if(~F.col("is_priced")).alias("unpriced_games"),
        bundle_price.cast("double").alias("bundle_brl"),
        separate_price.cast("double").alias("separate_brl"),
        (separate_price - bundle_price).cast("double").alias("saving_brl"),
    ).filter("games > 1")


def purchase_shortlist(
    spark: SparkSession,
    data_dir: str,
    memory_mb: float = 8192,
    storage_mb: float = 51200,
    count: int = 5,
    min_owners: int = 3,
) -> DataFrame:
    """Recommend games with a low cost per hour in each account's favourite genre, within memory and storage limits.

    Expected hours are the mean across a game's owners, and require at least ``min_owners``. Add-ons, demos and music
    are excluded. Returns up to ``count`` unowned games per account, ranked by ``place``.
    """
    data = Dataset(spark, data_dir)
    owned_games = materialize(
        holdings(data.playtime).select("account_id", "appid", "minutes")
    )
    base_games = load_documents_for_parsing(data).filter(
        F.lower(F.trim("type")) == "game"
    )
    compatible = check_size_fit(base_games, memory_mb, storage_mb).filter(
        "minimum_fit != 'too_heavy'"
    )
    prices = get_current_prices(data.details, data.rate_quotes).join(
        compatible, "appid", "left_semi"
    )
    return build_shortlists(
        owned_games,
        data.details,
        estimate_cost_per_hour(owned_games, prices, min_owners),
        count,
    )


def bundle_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate how much each bundle saves over buying its games individually.

    Returns one row per multi-game package, with both prices in BRL. A negative saving means the bundle costs more.
    A non-free game with no listed price is counted in ``unpriced_games`` and makes the saving null.
    """
    data = Dataset(spark, data_dir)
    return compare_bundle_prices(data.details, data.rate_quotes)
