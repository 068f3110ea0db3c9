"""History tables: month-end snapshots of the playtime mart and an SCD Type 2 game dimension."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.functions.lists import first_trimmed_element
from playshelf.functions.scalars import integer
from playshelf.functions.times import utc_date
from playshelf.operators import running
from playshelf.operators.ranking import max_rows_per_key
from playshelf.plans.entities import (
    HOLDING_KEY,
    find_hot_accounts,
    deduplicate_versions,
)
from playshelf.plans.marts.gold import is_valid_play, with_idle_days_and_share
from playshelf.plans.marts.silver import cast_playtime
from playshelf.plans.periods import collect_distinct_months, next_month
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse, Table

PLAYTIME_HISTORY = Table(
    "gold", "playtime_history", "The playtime mart as it stood on each as-of date"
)
GAME_HISTORY = Table(
    "gold",
    "game_history",
    "Each game's name, type, publisher and age, with validity periods",
)

READING_COLUMNS = [*HOLDING_KEY, "playtime_forever", "rtime_last_played"]


def _compute_reading_validity(readings: DataFrame, as_of_dates: Column) -> DataFrame:
    """Return readings with the date range, ``known_from`` to ``known_until``, in which each was its holding's latest."""
    deduplicated = readings.groupBy(*READING_COLUMNS).agg(
        F.min("ingest_date").alias("ingest_date")
    )
    known_from = F.get(
        F.filter(as_of_dates, lambda day: day >= F.col("ingest_date")), 0
    ).alias("known_from")
    latest = max_rows_per_key(
        deduplicated.select(*READING_COLUMNS, known_from),
        [*HOLDING_KEY, "known_from"],
        "rtime_last_played",
    )

    # Each holding now has at most one last-played time per as-of date, so a plain window is safe from skew.
    latest_first_window = Window.partitionBy(*HOLDING_KEY).orderBy(
        -F.unix_seconds("rtime_last_played")
    )
    superseded_on = F.min("known_from").over(
        latest_first_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return latest.withColumn(
        "known_until", F.coalesce(F.date_sub(superseded_on, 1), F.lit(date.max))
    )


def build_playtime_as_of(playtime: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build the playtime mart as of each of ``days`` in a single pass, using only rows ingested by that date.

    A row is valid from the first as-of date on or after its ingestion until a later play supersedes it. Rows are
    exploded only after that range is computed, so the cost scales with input plus output size, not their product.
    """
    as_of_dates = F.lit(sorted(set(days))).cast("array<date>")
    as_of = F.explode(
        F.filter(
            as_of_dates,
            lambda day: day.between(F.col("known_from"), F.col("known_until")),
        )
    )

    def build_snapshots(df: DataFrame, is_hot: bool) -> DataFrame:
        latest = _compute_reading_validity(df, as_of_dates).select(
            as_of.alias("as_of"), *READING_COLUMNS
        )
        return with_idle_days_and_share(latest, F.col("as_of"), is_hot, per=["as_of"])

    valid_plays = cast_playtime(
        playtime, utc_date("ingested_at").alias("ingest_date")
    ).filter(is_valid_play())
    return find_hot_accounts(playtime).apply(build_snapshots, valid_plays)


def build_validity_periods(details: DataFrame) -> DataFrame:
    """Return one row per game and period in which its tracked attributes were unchanged."""
    tracked = F.struct(
        "name",
        "type",
        first_trimmed_element("publishers").alias("publisher"),
        integer("required_age").alias("required_age"),
    )
    versions = deduplicate_versions(details)
    states = versions.select(
        "appid", F.col("ingested_at").alias("valid_from"), tracked.alias("tracked")
    )
    minute = running.minute("valid_from")
    with_previous = running.with_preceding_aggregates(
        states,
        ["appid"],
        ["valid_from"],
        minute,
        before=running.last_non_null("tracked"),
    )
    period_starts = with_previous.filter(~F.col("tracked").eqNullSafe(F.col("before")))
    # In reverse time order, the preceding row starts the next period, so its valid_from is this row's valid_to.
    periods = running.with_preceding_aggregates(
        period_starts.withColumn("backwards", -F.unix_micros("valid_from")),
        ["appid"],
        ["backwards"],
        -minute,
        valid_to=running.last_non_null("valid_from"),
    )
    return periods.select("appid", "valid_from", "valid_to", "tracked.*")


def backfill_month_end_playtime(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Backfill month-end snapshots of the playtime mart, using only rows ingested by each month end.

    This gives trend analysis a history that late-arriving rows cannot change. If ``as_of`` is set, only that date's
    partition is overwritten. Returns the history table, with the mart's columns for each ``as_of`` date.
    """
    playtime = Dataset(spark, data_dir).playtime
    if as_of:
        days = [as_of]
    else:
        days = [
            next_month(month) - timedelta(days=1)
            for month in collect_distinct_months(playtime, "ingested_at")
        ]
    return Lakehouse.at(spark, out_dir).replace_days(
        PLAYTIME_HISTORY, build_playtime_as_of(playtime, days), "as_of", days
    )


def game_dim_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each game's name, type, publisher and age limit.

    This supports point-in-time joins from fact tables. Returns one row per game and period, from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive, null for the current period).
    """
    return Lakehouse.at(spark, out_dir).replace(
        GAME_HISTORY, build_validity_periods(Dataset(spark, data_dir).details)
    )
