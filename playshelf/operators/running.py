"""Running values over ordered groups that may be too large for one task.

A plain window sends a whole group to one task. Here the order is cut into segments, such as minutes.
Each segment is summarised to one row, a small window over the summaries tells every segment what
came before it, and the real window runs per segment.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playshelf.functions.scalars import ColumnOrName, as_column

SEGMENTS_PER_DOUBLING = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A value and two ways to aggregate it: ``fold`` over rows in order, ``summarise`` over unordered rows."""

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]


def last_non_null(value: ColumnOrName) -> RunningAggregate:
    """The nearest earlier value that is not null."""
    return RunningAggregate(
        as_column(value),
        lambda column: F.last(column, ignorenulls=True),
        lambda column, position: F.max_by(column, F.when(column.isNotNull(), position)),
    )


def least(value: ColumnOrName) -> RunningAggregate:
    """The least of the earlier values."""
    return RunningAggregate(as_column(value), F.min, lambda column, _: F.min(column))


def total(value: ColumnOrName) -> RunningAggregate:
    """The sum of the earlier values."""
    return RunningAggregate(as_column(value), F.sum, lambda column, _: F.sum(column))


def count() -> RunningAggregate:
    """The number of earlier rows."""
    return total(F.lit(1))


def log_bucket(value: ColumnOrName) -> Column:
    """Segments for an order by number: narrow logarithmic ranges, about two thousand over all bigints."""
    value = as_column(value).cast("double")
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * SEGMENTS_PER_DOUBLING)


def minute(moment: ColumnOrName) -> Column:
    """Segments for an order by timestamp: half a million a year, enough to cut up even a single nightly load."""
    return F.floor(F.unix_seconds(moment) / 60)


def with_preceding_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    segment: Column | None,
    **measures: RunningAggregate
) -> DataFrame:
    """Add each of ``measures``, taken over the rows of the same key that come earlier in ``order``.

    A key's first row gets null. ``segment`` must never decrease along ``order``. Null is a key like
    any other. No task sees more than one segment of a key, or one row for each of its segments.
    Keys that are known to be small need no ``segment``, and get a plain window.
    """

    def folded(window: WindowSpec) -> dict[str, Column]:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: measure.fold(F.col(name)).over(earlier)
            for name, measure in measures.items()
        }

    rows = frame.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    if segment is None:
        return rows.withColumns(folded(Window.partitionBy(*keys).orderBy(*order)))

    rows = rows.withColumn("_segment", segment)
    # Without a struct in it, the summary is a hash aggregate and needs no sort.
    position = F.struct(*order) if len(order) > 1 else F.col(order[0])
    summaries = rows.groupBy(*keys, "_segment").agg(
        *[
            measure.summarise(F.col(name), position).alias(name)
            for name, measure in measures.items()
        ]
    )
    openings = summaries.withColumns(
        folded(Window.partitionBy(*keys).orderBy("_segment"))
    )

    within = Window.partitionBy(*keys, "_segment").orderBy(
        F.asc_nulls_last("_opening"), *order
    )
    return (
        rows.unionByName(
            openings.withColumn("_opening", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(folded(within))
        .filter(F.col("_opening").isNull())
        .drop("_segment", "_opening")
    )
