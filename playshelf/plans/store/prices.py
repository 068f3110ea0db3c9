"""Price validation, history and regional comparison across all store document versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import money
from playshelf.operators import running
from playshelf.operators.joins import join_as_of
from playshelf.operators.ranking import latest_per_key
from playshelf.operators.totals import with_group_totals
from playshelf.plans.entities import VERSION_ORDER, get_document_versions
from playshelf.plans.marts.rates import get_valid_quotes, with_current_rate
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize


def compare_displayed_prices(details: DataFrame) -> DataFrame:
    """Return the displayed and stored amounts for each priced version, and whether they match."""
    amounts = details.filter(F.col("data.price_overview").isNotNull()).select(
        "version_id",
        money.fill_missing_currency("data.price_overview.currency").alias("currency"),
        money.displayed_amount("data.price_overview.final_formatted").alias(
            "shown_price"
        ),
        money.price_from_cents("data.price_overview.final").alias("stored_price"),
    )
    return amounts.distinct().withColumn(
        "agrees", F.col("shown_price") == F.col("stored_price")
    )


def get_price_observations(details: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the document versions that have both a currency and a price."""
    prices = get_document_versions(details).select(
        "version_id",
        "appid",
        "ingested_at",
        "price_overview.currency",
        money.price_from_cents("price_overview.final").alias("price"),
        *extra_cols,
    )
    return prices.dropna(subset=["currency", "price"])


def with_as_of_rate(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the exchange ``rate`` as of each price observation, and the converted decimal ``price_brl``."""
    rates = latest_per_key(
        get_valid_quotes(quotes), ["currency", "quoted_at"], ["quote_id"]
    ).drop("quote_id")
    with_rates = join_as_of(prices, rates, "currency", "ingested_at", "quoted_at")
    return with_rates.withColumn("rate", money.fill_missing_rate("rate")).withColumn(
        "price_brl", money.convert_price("price", "rate")
    )


def build_price_history(details: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert each observed price to BRL at its as-of rate, and add the game's running minimum price."""
    with_rates = with_as_of_rate(get_price_observations(details).distinct(), quotes)
    converted = materialize(
        with_rates.withColumn("price_brl", F.col("price_brl").cast("double"))
    )
    # Break timestamp ties by ascending price so that all tied versions get the same running minimum.
    order_by = ["ingested_at", "price_brl"]
    segment = running.minute("ingested_at")
    history = running.with_preceding_aggregates(
        converted, ["appid"], order_by, segment, earlier=running.least("price_brl")
    )
    return history.select(
        "version_id",
        "appid",
        "ingested_at",
        "currency",
        "price",
        F.col("rate").cast("double"),
        "quoted_at",
        "price_brl",
        F.least("earlier", "price_brl").alias("lowest_brl"),
    )


def compute_price_levels(details: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute a price index per currency: the geometric mean of list prices relative to each game's overall mean.

    Uses only the latest list price per game and currency, and only currencies with a known exchange rate.
    """
    list_price = money.price_from_cents("price_overview.initial").alias("price")
    list_prices = (
        get_document_versions(details)
        .select("appid", *VERSION_ORDER, "price_overview.currency", list_price)
        .filter("price > 0")
    )
    with_rates = with_current_rate(
        latest_per_key(list_prices, ["appid", "currency"], VERSION_ORDER), quotes
    )
    comparable = with_rates.filter(
        F.col("quoted_at").isNotNull() | (F.col("currency") == money.BASE_CURRENCY)
    )
    log_prices = materialize(
        comparable.select(
            "appid", "currency", F.log(F.col("price") * F.col("rate")).alias("log_brl")
        )
    )
    with_game_means = with_group_totals(
        log_prices, ["appid"], usual=F.avg("log_brl"), currencies=F.count("*")
    )
    price_level = F.exp(F.avg(F.col("log_brl") - F.col("usual"))).alias("price_level")
    return (
        with_game_means.filter("currencies > 1")
        .groupBy("currency")
        .agg(F.count("*").alias("games"), price_level)
    )


def display_price_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each store page's displayed price against its stored amount.

    Displayed prices use locale-specific separators and can be stale, which is why the marts use the stored amount.
    Returns one row per priced version, with both amounts and whether they match.
    """
    return compare_displayed_prices(Dataset(spark, data_dir).details)


def price_history_brl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each game's BRL price history to distinguish exceptional discounts from routine ones.

    Each price is converted at the latest rate known at observation time, so later quotes never change it. Returns
    one row per priced version, with the game's lowest price to date.
    """
    dataset = Dataset(spark, data_dir)
    return build_price_history(dataset.details, dataset.rate_quotes)


def regional_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of the same games across currencies.

    Every BRL price is biased by the currency the store happened to return. Returns one row per currency, where a
    ``price_level`` above 1 means more expensive than average.
    """
    dataset = Dataset(spark, data_dir)
    return compute_price_levels(dataset.details, dataset.rate_quotes)
