"""Parse exchange rates from raw quote responses and convert prices to BRL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import money
from playshelf.operators.joins import join_lookup
from playshelf.operators.nested import with_non_null_column
from playshelf.operators.ranking import latest_per_key
from playshelf.plans.entities import current_documents
from playshelf.sources.dataset import Dataset

HTTP_OK = 200


def parse_valid_bid() -> Column:
    """Return the requested currency's bid if the response succeeded and the bid is positive, otherwise null."""
    return F.when(
        F.col("http_status") == HTTP_OK, money.extract_bid_rate("body", "currency")
    )


def get_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that have a valid bid, with the bid in ``rate``."""
    bids = with_non_null_column(quotes, "rate", parse_valid_bid())
    return bids.select(
        "currency", "rate", F.col("fetched_at").alias("quoted_at"), "quote_id"
    )


def with_current_rate(df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the latest valid ``rate`` for each row's currency, defaulting to 1 with a null ``quoted_at``."""
    valid_quotes = get_valid_quotes(quotes).filter(
        F.col("currency") != money.NO_CURRENCY
    )
    latest_rates = latest_per_key(
        valid_quotes, ["currency"], ["quoted_at", "quote_id"]
    ).drop("quote_id")
    return join_lookup(df, latest_rates, "currency").withColumn(
        "rate", money.fill_missing_rate("rate")
    )


def with_price_brl(games: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``rate`` and ``price_brl``, both decimal, to games with a ``currency``, ``price`` and ``is_free``."""
    price_brl = F.when(F.col("is_free"), 0).otherwise(
        money.convert_price("price", "rate")
    )
    return with_current_rate(games, quotes).withColumn("price_brl", price_brl)


def build_rate_table(details: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the rate for each currency in which a game is currently priced, and for the no-currency sentinel."""
    currencies = current_documents(details).select("price_overview.currency").dropna()
    sentinel = details.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(money.NO_CURRENCY).alias("currency")
    )
    rates = with_current_rate(currencies.unionByName(sentinel).distinct(), quotes)
    return rates.select("currency", F.col("rate").cast("double"), "quoted_at")


def exchange_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest valid BRL rate for each currency in which games are priced.

    A failed request never overrides an earlier rate. Returns a row per currency, plus one for the no-currency
    sentinel. A currency that was never quoted gets the default rate of 1, identifiable by its null ``quoted_at``.
    """
    data = Dataset(spark, data_dir)
    return build_rate_table(data.details, data.rate_quotes)
