"""Helpers to list and filter a table's calendar periods, for jobs that replay it in batches."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.times import in_date_range, start_of_day, utc_date


def _collect_distinct_dates(df: DataFrame, date_expr: Column) -> list[date]:
    """Collect sorted distinct dates to the driver. The result is bounded by the date range, not the table size."""
    return sorted(row[0] for row in df.select(date_expr).distinct().collect())


def collect_distinct_days(df: DataFrame, timestamp_col: str) -> list[date]:
    """Return the sorted distinct UTC dates in a timestamp column."""
    return _collect_distinct_dates(df, utc_date(timestamp_col))


def collect_distinct_months(df: DataFrame, timestamp_col: str) -> list[date]:
    """Return the sorted start dates of the distinct UTC months in a timestamp column."""
    return _collect_distinct_dates(df, F.trunc(utc_date(timestamp_col), "month"))


def next_month(month: date) -> date:
    """Return the first day of the following month."""
    return (month.replace(day=1) + timedelta(days=32)).replace(day=1)


def filter_by_day(df: DataFrame, timestamp_col: str, day: date | None) -> DataFrame:
    """Filter to one UTC day, or return all rows if ``day`` is None."""
    return (
        df.filter(in_date_range(timestamp_col, day, day + timedelta(days=1)))
        if day
        else df
    )


def filter_through_day(df: DataFrame, timestamp_col: str, day: date) -> DataFrame:
    """Filter to rows on or before the given UTC day."""
    return df.filter(F.col(timestamp_col) < start_of_day(day + timedelta(days=1)))


def filter_by_month(df: DataFrame, timestamp_col: str, month: date) -> DataFrame:
    """Filter to the UTC month that starts on ``month``."""
    return df.filter(in_date_range(timestamp_col, month, next_month(month)))
