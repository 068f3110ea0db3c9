"""Each account's purchase history since it was first tracked, with point-in-time prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF
from playshelf.functions.scalars import integer
from playshelf.functions.times import days_since, utc_date
from playshelf.operators import running
from playshelf.operators.joins import join_as_of, join_lookup
from playshelf.operators.ranking import latest_per_key
from playshelf.plans.entities import HOLDING_KEY, parse_playtime_readings
from playshelf.plans.periods import filter_through_day
from playshelf.plans.store.prices import with_as_of_rate, get_price_observations
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize


def infer_acquisitions(playtime: DataFrame) -> DataFrame:
    """Return holdings first ingested after the account's first tracked day, with that timestamp as ``acquired_at``."""
    by_holding = playtime.groupBy("account_id", integer("appid").alias("appid"))
    first_seen = materialize(by_holding.agg(F.min("ingested_at").alias("acquired_at")))
    accounts = first_seen.groupBy("account_id").agg(
        utc_date(F.min("acquired_at")).alias("tracked_from")
    )
    with_tracking_start = join_lookup(
        first_seen.dropna(subset="appid"), accounts, "account_id"
    )
    return with_tracking_start.filter(
        utc_date("acquired_at") > F.col("tracked_from")
    ).drop("tracked_from")


def with_purchase_price(
    acquisitions: DataFrame, details: DataFrame, quotes: DataFrame
) -> DataFrame:
    """As-of join each acquisition to the game's latest prior BRL price, with its timestamp and discount."""
    discount = integer("price_overview.discount_percent").alias("discount_percent")
    observations = latest_per_key(
        get_price_observations(details, discount),
        ["appid", "ingested_at"],
        ["version_id"],
    )
    prices = with_as_of_rate(materialize(observations), quotes).select(
        "appid",
        F.col("ingested_at").alias("priced_at"),
        "price_brl",
        "discount_percent",
    )
    return join_as_of(
        materialize(acquisitions),
        materialize(prices),
        "appid",
        "acquired_at",
        "priced_at",
    )


def with_cumulative_spend(purchases: DataFrame) -> DataFrame:
    """Add a running total of spend per account. Games acquired at the same time share the same total."""
    baskets = purchases.groupBy("account_id", "acquired_at").agg(
        F.zeroifnull(F.sum("price_brl")).alias("basket")
    )
    running_totals = running.with_preceding_aggregates(
        baskets,
        ["account_id"],
        ["acquired_at"],
        utc_date("acquired_at"),
        earlier=running.total("basket"),
    )
    return join_lookup(purchases, running_totals, ["account_id", "acquired_at"]).select(
        *HOLDING_KEY,
        "acquired_at",
        "priced_at",
        F.col("price_brl").cast("double").alias("paid_brl"),
        "discount_percent",
        (F.zeroifnull("earlier") + F.col("basket")).cast("double").alias("spent_brl"),
    )


def with_early_minutes(
    purchases: DataFrame, playtime: DataFrame, window_days: int
) -> DataFrame:
    """Add ``minutes``, the maximum playtime ingested within ``window_days`` calendar days of purchase, inclusive."""
    readings = join_lookup(
        parse_playtime_readings(playtime),
        purchases.select(*HOLDING_KEY, "acquired_at"),
        HOLDING_KEY,
        "inner",
    )
    early_readings = readings.filter(
        days_since("acquired_at", utc_date("ingested_at")) <= window_days
    ).groupBy(*HOLDING_KEY)
    return purchases.join(
        early_readings.agg(F.greatest(F.max("minutes"), F.lit(0)).alias("minutes")),
        HOLDING_KEY,
    )


def _load_paid_purchases(
    data: Dataset, as_of: date, window_days: int, still_young: bool
) -> DataFrame:
    """Load paid purchases with their early playtime: at most ``window_days`` old if ``still_young``, else older."""
    playtime = filter_through_day(data.playtime, "ingested_at", as_of)
    acquisitions = infer_acquisitions(playtime).filter(
        (days_since("acquired_at", F.lit(as_of)) <= window_days) == still_young
    )
    paid_purchases = with_purchase_price(
        acquisitions, data.details, data.rate_quotes
    ).filter("price_brl > 0")
    return with_early_minutes(materialize(paid_purchases), playtime, window_days)


def purchase_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct when each account acquired its games and their BRL prices at the time.

    Games present on an account's first day predate tracking and are excluded. Returns one row per later acquisition,
    with the latest prior price and discount (null if there is none) and the account's cumulative ``spent_brl``.
    """
    data = Dataset(spark, data_dir)
    return with_cumulative_spend(
        materialize(
            with_purchase_price(
                infer_acquisitions(data.playtime), data.details, data.rate_quotes
            )
        )
    )


def refund_candidates(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    refund_days: int = 14,
    refund_minutes: int = 120,
) -> DataFrame:
    """List recent purchases with low playtime that are still eligible for a refund.

    A game is refundable within ``refund_days`` if it has been played for less than ``refund_minutes``. Returns one row
    per eligible purchase with a known price, with its cost, minutes played and ``days_left`` after ``as_of``.
    """
    recent_purchases = _load_paid_purchases(
        Dataset(spark, data_dir), as_of, refund_days, still_young=True
    )
    return recent_purchases.filter(F.col("minutes") < refund_minutes).select(
        *HOLDING_KEY,
        "acquired_at",
        F.col("price_brl").cast("double").alias("paid_brl"),
        "minutes",
        (refund_days - days_since("acquired_at", F.lit(as_of))).alias("days_left"),
    )


def discount_purchase_outcomes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    trial_days: int = 28,
    band_percent: int = 25,
) -> DataFrame:
    """Report whether games bought at a discount get played.

    Each paid purchase is evaluated over its first ``trial_days``. More recent purchases are excluded so that all have
    the same observation window. Returns one row per discount band, identified by ``up_to_percent`` (0 for full price),
    with the purchase count, unplayed share, total spend and cost per hour.
    """
    mature_purchases = _load_paid_purchases(
        Dataset(spark, data_dir), as_of, trial_days, still_young=False
    )
    discount_band = (
        F.ceil(F.greatest("discount_percent", F.lit(0)) / band_percent) * band_percent
    )
    total_spend = F.sum("price_brl").cast("double")
    return mature_purchases.groupBy(discount_band.alias("up_to_percent")).agg(
        F.count("*").alias("purchases"),
        (F.count_if(F.col("minutes") == 0) / F.count("*")).alias("unplayed_share"),
        total_spend.alias("spent_brl"),
        F.try_divide(total_spend, F.sum("minutes") / 60).alias("brl_per_hour"),
    )
