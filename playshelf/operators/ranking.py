"""Top-N and latest-record selection per key.

Filtering on rank lets Spark apply a group limit inside each map task, so a hot key contributes only a few
rows per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playshelf.functions.scalars import ColumnOrName


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by each of ``version_cols`` descending."""
    return first_per_key(df, keys, [F.desc(name) for name in version_cols])


def max_rows_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return all rows with their key's maximum ``value_col``. Deduplicate first: duplicates tie and land in one task."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(value_col)))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def latest_with_ties(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return all distinct rows at each key's latest ``timestamp_col``. Rows with a null timestamp are dropped."""
    return max_rows_per_key(
        df.filter(F.col(timestamp_col).isNotNull()).distinct(), keys, timestamp_col
    )
