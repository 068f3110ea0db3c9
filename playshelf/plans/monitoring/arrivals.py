"""Daily feed volumes and ingest latency."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF, TRACKING_START_DATE
from playshelf.functions.times import HOUR_SECONDS, epoch_seconds, utc_date
from playshelf.operators.totals import median_from_histogram
from playshelf.plans.entities import deduplicate_plays, get_play_readings
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize

BASELINE_DAYS = 7


def count_rows_per_day(feeds: dict[str, DataFrame], as_of: date) -> DataFrame:
    """Count daily rows per feed (one timestamp column each), zero-filled from its first day to before ``as_of``."""
    arrivals = [
        timestamps.select(
            F.lit(feed).alias("feed"),
            utc_date(timestamps.columns[0]).alias("arrival_date"),
        )
        for feed, timestamps in feeds.items()
    ]
    complete_days = reduce(DataFrame.unionByName, arrivals).filter(
        F.col("arrival_date") < as_of
    )
    counts = complete_days.groupBy("feed", "arrival_date").count()
    next_date = F.lead("arrival_date").over(
        Window.partitionBy("feed").orderBy("arrival_date")
    )
    date_ranges = counts.withColumn(
        "until", F.date_sub(F.coalesce(next_date, F.lit(as_of)), 1)
    )
    days = date_ranges.select(
        "feed",
        "count",
        F.posexplode(F.sequence("arrival_date", "until")).alias("later", "day"),
    )
    row_count = F.when(F.col("later") == 0, F.col("count")).otherwise(0)
    return days.select(
        "feed", F.col("day").alias("arrival_date"), row_count.alias("row_count")
    )


def flag_volume_anomalies(daily_counts: DataFrame, factor: float) -> DataFrame:
    """Add the rolling median of prior non-empty days, and flag days that are empty or deviate by over ``factor``x."""
    # Each feed has one row per calendar day here, so the window partitions stay small.
    prior_window = (
        Window.partitionBy("feed")
        .orderBy("arrival_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count = F.col("row_count")
    baseline = F.col("usual_rows")
    indexed = daily_counts.withColumn(
        "active_before", F.count_if(count > 0).over(prior_window)
    )
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("active_before")
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    with_baseline = indexed.withColumn(
        "usual_rows", F.percentile(F.when(count > 0, count), 0.5).over(baseline_window)
    )
    status = (
        F.when(count == 0, "silent")
        .when(baseline.isNull(), "first")
        .when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
    )
    return with_baseline.drop("active_before").withColumn(
        "status", status.otherwise("usual")
    )


def compute_daily_ingest_latency(
    playtime: DataFrame, tracking_start: date, late_hours: int
) -> DataFrame:
    """Return the number of new plays and their latency statistics, in whole hours, per ingest date.

    Excludes plays before ``tracking_start``, which came with the initial load, and future-dated plays, whose latency
    would be negative.
    """
    plays = deduplicate_plays(
        get_play_readings(playtime).filter(
            F.col("played_at") >= epoch_seconds(tracking_start)
        )
    )
    hours = F.floor(
        (F.unix_seconds("ingested_at") - F.col("played_at")) / HOUR_SECONDS
    ).alias("hours")
    latencies = plays.select(
        utc_date("ingested_at").alias("ingest_date"), hours
    ).filter("hours >= 0")
    histogram = materialize(latencies.groupBy("ingest_date", "hours").count())
    daily_stats = histogram.groupBy("ingest_date").agg(
        F.sum("count").alias("plays"),
        F.sum(F.when(F.col("hours") >= late_hours, F.col("count")).otherwise(0)).alias(
            "late_plays"
        ),
        F.max("hours").alias("longest_hours"),
    )
    medians = median_from_histogram(histogram, ["ingest_date"], "hours")
    return daily_stats.join(
        medians.withColumnRenamed("median", "median_hours"), "ingest_date"
    )


def daily_feed_volumes(
    spark: SparkSession, data_dir: str, factor: float = 2.0, as_of: date = AS_OF
) -> DataFrame:
    """Flag days on which a feed's row count is far above or below its recent baseline.

    Returns one row per feed and complete day before ``as_of``, so a stalled feed still appears. ``status`` is
    ``silent`` for zero rows, and ``low`` or ``high`` if the count deviates from the baseline by over ``factor`` times.
    """
    data = Dataset(spark, data_dir)
    feeds = {
        "library_replies": data.library_replies.select("fetched_at"),
        "detail_replies": data.detail_replies.select("fetched_at"),
        "rate_quotes": data.rate_quotes.select("fetched_at"),
        "snapshot_files": data.snapshot_files.select("modified_at"),
        "detail_files": data.detail_files.select("modified_at"),
        "bronze_playtime": data.playtime.select("ingested_at"),
        "bronze_details": data.details.select("ingested_at"),
    }
    return flag_volume_anomalies(count_rows_per_day(feeds, as_of), factor)


def play_arrival_delays(
    spark: SparkSession,
    data_dir: str,
    tracking_began: date = TRACKING_START_DATE,
    late_hours: int = 48,
) -> DataFrame:
    """Measure how long plays take to reach bronze, showing how far back late data can change daily metrics.

    Returns one row per ingest date with the number of new plays, the number delayed by at least ``late_hours``, and the
    median and maximum latency.
    """
    return compute_daily_ingest_latency(
        Dataset(spark, data_dir).playtime, tracking_began, late_hours
    )
