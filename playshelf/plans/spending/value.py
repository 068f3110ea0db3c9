"""Value-for-money metrics. A game's current price in BRL is used as a proxy for its purchase price."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF
from playshelf.functions.scalars import boolean
from playshelf.functions.times import epoch_date
from playshelf.operators import running
from playshelf.operators.joins import join_lookup
from playshelf.operators.totals import with_group_totals
from playshelf.plans.entities import (
    HOLDING_KEY,
    explode_by_genre,
    current_documents,
    holdings,
    find_hot_accounts,
    is_played,
)
from playshelf.plans.marts.rates import with_price_brl
from playshelf.plans.marts.silver import price_columns
from playshelf.sources.dataset import Dataset


def get_current_prices(details: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the current ``price_brl`` of every game that has a store document."""
    games = current_documents(details).select(
        "appid", boolean("is_free").alias("is_free"), *price_columns()
    )
    return with_price_brl(games, quotes).select("appid", "price_brl")


def load_priced_holdings(dataset: Dataset) -> DataFrame:
    """Load all holdings with their game's ``price_brl``, which is null if the game has no store document."""
    return join_lookup(
        holdings(dataset.playtime),
        get_current_prices(dataset.details, dataset.rate_quotes),
        "appid",
    )


def _per_hour(amount_col: str, minutes_col: str) -> Column:
    return F.try_divide(F.col(amount_col).cast("double"), F.col(minutes_col) / 60)


def hourly_costs(priced: DataFrame, hot: bool = True) -> DataFrame:
    """Rank each account's paid games by ascending cost per hour played, with unplayed games last."""
    # A scale of 23 distinguishes any two different ratios of cents to ten-digit minutes.
    exact_cost = F.try_divide(
        F.col("price_brl").try_cast("decimal(38,23)"),
        F.col("minutes").cast("decimal(10,0)"),
    )
    paid_games = priced.filter(F.col("price_brl") > 0).select(
        *HOLDING_KEY,
        "price_brl",
        "minutes",
        (~is_played()).alias("unplayed"),
        exact_cost.alias("cost"),
    )
    # To limit skew, segment hot accounts by their sort key: cost for played games, appid for unplayed games.
    bucket_value = F.when(is_played(), F.col("cost").cast("double") * 6000).otherwise(
        F.col("appid")
    )
    segment = F.struct("unplayed", running.log_bucket(bucket_value)) if hot else None
    order_by = ["unplayed", "cost", "appid"]
    ranked = running.with_preceding_aggregates(
        paid_games, ["account_id"], order_by, segment, cheaper=running.count()
    )
    return ranked.select(
        *HOLDING_KEY,
        F.col("price_brl").cast("double"),
        (F.col("minutes") / 60).alias("hours"),
        _per_hour("price_brl", "minutes").alias("brl_per_hour"),
        (F.coalesce("cheaper", F.lit(0)) + 1).cast("int").alias("place"),
    )


def compute_genre_costs(priced: DataFrame, details: DataFrame) -> DataFrame:
    """Compute spending and cost per hour by account and genre, plus the genre's cost per hour across all accounts."""
    spending = (
        explode_by_genre(priced.filter(F.col("price_brl") > 0), details)
        .groupBy("account_id", "genre_id")
        .agg(
            F.count("*").alias("paid_games"),
            F.count_if(~is_played()).alias("unplayed_games"),
            F.sum("price_brl").alias("spent_brl"),
            F.sum("minutes").alias("minutes"),
        )
    )
    with_totals = with_group_totals(
        spending,
        ["genre_id"],
        all_spent=F.sum("spent_brl"),
        all_minutes=F.sum("minutes"),
    )
    return with_totals.select(
        "account_id",
        "genre_id",
        "paid_games",
        "unplayed_games",
        F.col("spent_brl").cast("double"),
        (F.col("minutes") / 60).alias("hours"),
        _per_hour("spent_brl", "minutes").alias("brl_per_hour"),
        _per_hour("all_spent", "all_minutes").alias("all_brl_per_hour"),
    )


def summarize_backlogs(priced: DataFrame, as_of: date, dormant_days: int) -> DataFrame:
    """Compute the count and total price of each account's owned, unplayed and dormant games."""
    is_dormant = F.datediff(F.lit(as_of), epoch_date("played_at")) > dormant_days

    def sum_price_if(condition: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(condition, F.col("price_brl"))).cast("double"), F.lit(0.0)
        )

    return priced.groupBy("account_id").agg(
        F.count("*").alias("games"),
        F.count_if(~is_played()).alias("unplayed_games"),
        F.count_if(is_dormant).alias("dormant_games"),
        sum_price_if(F.lit(True)).alias("library_brl"),
        sum_price_if(~is_played()).alias("unplayed_brl"),
        sum_price_if(is_dormant).alias("dormant_brl"),
    )


def cost_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per hour played for each paid game an account owns.

    Returns one row per account and paid game. ``place`` is the rank within the account by ascending cost per hour,
    with unplayed games last.
    """
    dataset = Dataset(spark, data_dir)
    return find_hot_accounts(dataset.playtime).apply(
        hourly_costs, load_priced_holdings(dataset)
    )


def genre_value_for_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's value for money by genre.

    Unplayed purchases count toward spending. Returns one row per account and genre with its paid game count,
    spending, hours and cost per hour, plus the cost per hour across all accounts as a baseline.
    """
    dataset = Dataset(spark, data_dir)
    return compute_genre_costs(load_priced_holdings(dataset), dataset.details)


def unplayed_backlog(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, dormant_days: int = 365
) -> DataFrame:
    """Summarize the value of unplayed and dormant games in each library.

    Returns one row per account with the count and total price of its owned, unplayed and dormant games. A game is
    dormant if it was last played more than ``dormant_days`` before ``as_of``.
    """
    return summarize_backlogs(
        load_priced_holdings(Dataset(spark, data_dir)), as_of, dormant_days
    )
