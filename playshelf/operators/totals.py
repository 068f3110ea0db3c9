"""Group-level aggregates and rankings that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playshelf.operators import running
from playshelf.operators.joins import join_group_values, join_lookup
from playshelf.sources.scratch import materialize


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *, hot: bool = True, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    Groups that may be ``hot`` use map-side aggregation and are joined back. Groups known to be small use a window.
    """
    if not hot:
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in aggregates.items()
            }
        )
    totals_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_group_values(df, totals_df, keys)


def median_from_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str = "count"
) -> DataFrame:
    """Compute the exact ``median`` per key from a histogram with one row per key and non-null ``value_col``."""
    cumulative_df = running.with_preceding_aggregates(
        df,
        keys,
        [value_col],
        running.log_bucket(value_col),
        _below=running.total(count_col),
    )
    cumulative_df = join_group_values(
        cumulative_df, df.groupBy(*keys).agg(F.sum(count_col).alias("_size")), keys
    )
    count_below = F.coalesce("_below", F.lit(0))
    # The midpoint falls either within one value's cumulative range or on the boundary between two values.
    midpoint_df = cumulative_df.filter(
        F.col("_size").between(count_below * 2, (count_below + F.col(count_col)) * 2)
    )
    return midpoint_df.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def with_global_rank(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``place``, the 1-based global rank by descending ``value_col``. Ties share a rank and leave a gap."""
    counts_df = (
        df.groupBy(value_col).count().withColumn("_descending", -F.col(value_col))
    )
    cumulative_df = running.with_preceding_aggregates(
        counts_df,
        [],
        ["_descending"],
        running.log_bucket("_descending"),
        _ahead=running.total("count"),
    )
    return join_lookup(
        df,
        cumulative_df.select(
            value_col, (F.coalesce("_ahead", F.lit(0)) + 1).alias("place")
        ),
        value_col,
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per key in ascending ``order``. Each task numbers one range partition."""
    # Range boundaries are sampled, so materialize the result before it is read twice.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    numbered_df = running.with_preceding_aggregates(
        partitioned_df, keys, order, F.col("_range"), **{output_col: running.count()}
    )
    return numbered_df.withColumn(
        output_col, F.coalesce(output_col, F.lit(0)) + 1
    ).drop("_range")
