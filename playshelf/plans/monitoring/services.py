"""Call outcomes and incidents for the library, store and exchange rate services."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.functions import json_text
from playshelf.functions.times import utc_date
from playshelf.operators import running
from playshelf.plans.loading.documents import parse_reply_document
from playshelf.plans.loading.snapshots import has_games
from playshelf.plans.marts.rates import HTTP_OK, parse_valid_bid
from playshelf.sources.dataset import Dataset, repartition_for_parsing

HTTP_TOO_MANY_REQUESTS = 429


def _classify_outcome(is_usable: Column) -> Column:
    status = F.col("http_status")
    return (
        F.when(is_usable, "usable")
        .when(status.isNull(), "timeout")
        .when(status == HTTP_TOO_MANY_REQUESTS, "throttled")
        .when(status != HTTP_OK, "http_error")
        .when(json_text.parse("body").isNull(), "unreadable")
        .otherwise("empty")
    )


def classify_calls(
    library_replies: DataFrame, detail_replies: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return each call's ``service``, timestamp and ``outcome``, validating replies as the load jobs do."""
    services = {
        "library": (repartition_for_parsing(library_replies), has_games("body")),
        "store": (
            repartition_for_parsing(detail_replies),
            parse_reply_document("body").isNotNull(),
        ),
        "rates": (quotes, parse_valid_bid().isNotNull()),
    }
    calls = [
        replies.select(
            F.lit(service).alias("service"),
            "fetched_at",
            _classify_outcome(is_usable).alias("outcome"),
        )
        for service, (replies, is_usable) in services.items()
    ]
    return reduce(DataFrame.unionByName, calls)


def count_daily_outcomes(calls: DataFrame) -> DataFrame:
    """Count calls per service, day and outcome, with each outcome's share of the service's daily total."""
    grouped = calls.groupBy(
        "service", utc_date("fetched_at").alias("call_date"), "outcome"
    )
    day_window = Window.partitionBy("service", "call_date")
    return grouped.agg(F.count("*").alias("calls")).withColumn(
        "share", F.col("calls") / F.sum("calls").over(day_window)
    )


def detect_failure_bursts(
    calls: DataFrame, max_gap_minutes: int, min_failures: int, min_failure_rate: float
) -> DataFrame:
    """Sessionize each service's failing minutes into bursts, splitting on gaps longer than ``max_gap_minutes``.

    A minute is failing if it reaches ``min_failure_rate``. A burst must reach that rate overall and contain at least
    ``min_failures``. Empty replies, such as those for private accounts, are not failures. Calls are pre-aggregated per
    minute, so window partition size is bounded by the time range regardless of call volume.
    """
    failed_at = F.when(~F.col("outcome").isin("usable", "empty"), F.col("fetched_at"))
    minute_stats = calls.groupBy(
        "service", running.minute("fetched_at").alias("minute")
    ).agg(
        F.min(failed_at).alias("first_at"),
        F.max(failed_at).alias("last_at"),
        F.count(failed_at).alias("failures"),
        F.count("*").alias("calls"),
    )
    failure_rate = F.col("failures") / F.col("calls")
    failing_minute = F.when(failure_rate >= min_failure_rate, F.col("minute"))
    window = Window.partitionBy("service").orderBy("minute")
    next_failing = F.min(failing_minute).over(window.rangeBetween(0, max_gap_minutes))
    with_bounds = minute_stats.withColumns(
        {"last_bad": F.max(failing_minute).over(window), "next_bad": next_failing}
    )
    burst_minutes = with_bounds.filter(
        F.col("next_bad") - F.col("last_bad") <= max_gap_minutes
    )
    with_start_flag = burst_minutes.withColumn(
        "opens", F.col("last_bad") - F.lag("last_bad").over(window) > max_gap_minutes
    )
    bursts = with_start_flag.withColumn(
        "burst", F.count_if("opens").over(window)
    ).groupBy("service", "burst")
    totals = bursts.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("failures").alias("failures"),
        F.sum("calls").alias("calls"),
    )
    incidents = totals.filter(
        (F.col("failures") >= min_failures) & (failure_rate >= min_failure_rate)
    )
    return incidents.drop("burst").withColumn("failure_share", failure_rate)


def _load_calls(data: Dataset) -> DataFrame:
    return classify_calls(data.library_replies, data.detail_replies, data.rate_quotes)


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily call outcomes for each service.

    Returns one row per service, day and outcome: ``usable``, ``timeout``, ``throttled``, ``http_error``, ``unreadable``
    or ``empty``.
    """
    return count_daily_outcomes(_load_calls(Dataset(spark, data_dir)))


def service_incidents(
    spark: SparkSession,
    data_dir: str,
    quiet_minutes: int = 5,
    min_failures: int = 3,
    min_share: float = 0.25,
) -> DataFrame:
    """Group each service's failed calls into incidents to distinguish outages from isolated failures.

    Detection uses the per-minute failure rate, so higher traffic alone does not produce more incidents. Returns the
    incidents with at least ``min_failures`` failures and a failure rate of at least ``min_share``.
    """
    return detect_failure_bursts(
        _load_calls(Dataset(spark, data_dir)), quiet_minutes, min_failures, min_share
    )
