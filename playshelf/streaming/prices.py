"""Streaming alerts for game price drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.operators import running
from playshelf.operators.joins import join_lookup
from playshelf.operators.ranking import latest_per_key
from playshelf.plans.store.prices import get_price_observations
from playshelf.sources.batches import BATCH_COLUMN, BatchFolder, KeyedTable
from playshelf.sources.dataset import BATCH_BYTES, StreamingDataset
from playshelf.sources.folders import Folder
from playshelf.sources.scratch import materialize, resolve_output_folder
from playshelf.streaming.feeds import process_available_batches

MARKET_KEY = ["appid", "currency"]
OBSERVED_PRICES_SCHEMA = "version_id bigint, appid bigint, ingested_at timestamp, currency string, price double"
LAST_PRICES_SCHEMA = (
    "appid bigint, currency string, ingested_at timestamp, price double, lowest double"
)
ALERTS_SCHEMA = (
    "version_id bigint, appid bigint, currency string, ingested_at timestamp, "
    "old_price double, new_price double, new_low boolean, withdrawn boolean"
)


def alerts_folder(folder: Folder) -> BatchFolder:
    """Return the alert log. An alert is appended once, and again as ``withdrawn`` if a late version invalidates it."""
    return BatchFolder(folder / "alerts", ALERTS_SCHEMA)


def read_active_alerts(folder: Folder) -> DataFrame:
    """Return the alerts that have not been withdrawn."""
    alerts = alerts_folder(folder).read()
    return (
        alerts.filter("NOT withdrawn")
        .drop("withdrawn")
        .exceptAll(alerts.filter("withdrawn").drop("withdrawn"))
    )


def find_price_drops(prices: DataFrame) -> DataFrame:
    """Return the prices that are lower than the previous price for the same game and currency."""
    with_previous = running.with_preceding_aggregates(
        prices,
        MARKET_KEY,
        ["ingested_at"],
        running.minute("ingested_at"),
        old_price=running.last_non_null("price"),
        old_low=running.least("lowest"),
    )
    return with_previous.filter(F.col("price") < F.col("old_price")).select(
        "version_id",
        *MARKET_KEY,
        "ingested_at",
        "old_price",
        F.col("price").alias("new_price"),
        (F.col("price") < F.col("old_low")).alias("new_low"),
    )


def consume_prices(details: DataFrame, folder: Folder) -> None:
    """Emit price drop alerts for each batch of document versions.

    A state row per game and currency, holding its latest and lowest prices, is prepended to the batch's prices. Only
    if a version is no newer than that row is the game's price history reread to correct its alerts.
    """
    price_log = BatchFolder(folder / "observed", OBSERVED_PRICES_SCHEMA)
    last_prices = KeyedTable(folder / "last_prices", LAST_PRICES_SCHEMA, MARKET_KEY)

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        price_log.append(batch_name, batch_df)
        observations = price_log.read_batch(batch_name)
        markets = observations.groupBy(*MARKET_KEY).agg(
            F.min("ingested_at").alias("first_at")
        )
        prior_state = last_prices.read(
            matching=markets.select(*MARKET_KEY), before=batch_name
        ).join(markets, MARKET_KEY)
        prior_state = materialize(
            prior_state.withColumn(
                "is_late", F.col("first_at") <= F.col("ingested_at")
            ).drop("first_at")
        )
        late_markets = prior_state.filter("is_late").select(*MARKET_KEY)
        existing_alerts = read_active_alerts(folder).limit(0)
        if not late_markets.isEmpty():
            history = price_log.read_batches(price_log.batches(before=batch_name)).drop(
                BATCH_COLUMN
            )
            observations = observations.unionByName(
                join_lookup(history, late_markets, MARKET_KEY, "left_semi")
            )
            existing_alerts = join_lookup(
                read_active_alerts(folder), late_markets, MARKET_KEY, "left_semi"
            ).select(*existing_alerts.columns)

        deduplicated = latest_per_key(
            observations, [*MARKET_KEY, "ingested_at"], ["version_id"]
        ).withColumn("lowest", F.col("price"))
        prices = materialize(
            deduplicated.unionByName(
                prior_state.filter("NOT is_late").drop("is_late"),
                allowMissingColumns=True,
            )
        )
        price_drops = find_price_drops(prices)
        new_alerts = price_drops.exceptAll(existing_alerts)
        stale_alerts = existing_alerts.exceptAll(price_drops)
        changes = new_alerts.withColumn("withdrawn", F.lit(False)).union(
            stale_alerts.withColumn("withdrawn", F.lit(True))
        )
        alerts_folder(folder).append(batch_name, changes)
        new_state = prices.groupBy(*MARKET_KEY).agg(
            F.max("ingested_at").alias("ingested_at"),
            F.max_by("price", "ingested_at").alias("price"),
            F.min("lowest").alias("lowest"),
        )
        last_prices.upsert(batch_name, new_state)

    process_available_batches(get_price_observations(details), folder, process_batch)


def stream_price_drops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream document versions and record an alert for each price drop.

    Prices are compared in ingestion order and only within a currency. Each run processes new bronze files.
    Returns all active alerts, with the old and new price and whether the new price is the lowest so far.
    """
    folder = resolve_output_folder(spark, out_dir) / "streams" / "prices"
    consume_prices(StreamingDataset(spark, data_dir, batch_bytes).details, folder)
    return read_active_alerts(folder)
