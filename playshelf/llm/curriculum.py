"""Mix data sources with weights that vary over the course of training, using only native Spark expressions.

Training progress is a position from 0 to 1. A source's schedule lists its weights at evenly spaced positions, which
are linearly interpolated. The integral of the schedule determines the source's share of the word budget, and the
normalized cumulative integral (CDF) gives the fraction of that share consumed by each position. Each copy of a document
is placed at the inverse CDF of its midpoint, so sorting by position interleaves the sources according to schedule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playshelf.functions.scalars import ColumnOrName, as_column
from playshelf.llm.documents import packed, restore_input_columns
from playshelf.operators import running
from playshelf.operators.joins import join_lookup
from playshelf.operators.totals import with_row_number
from playshelf.session import get_task_count
from playshelf.sources.scratch import materialize, materialize_and_measure

# Split each source's running total into this many segments per task, so that a large source does not cause skew.
SEGMENTS_PER_TASK = 8


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin as the ``weights`` of each ``source``, in code point order with nulls last."""
    sources = documents.select(
        F.col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    schedule_array = F.array(
        *[F.lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    weights = F.get(schedule_array, ((F.col("place") - 1) % len(schedules)).cast("int"))
    return with_row_number(sources, ["unnamed", "source"], "place").select(
        "source", weights.alias("weights")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each schedule's cumulative ``areas`` and mean ``weight``, with its source as the join ``key``."""
    deduplicated = schedules.groupBy(F.struct("source").alias("key")).agg(
        F.max("weights").alias("weights")
    )
    clamped = F.transform(
        "weights", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    valid_schedules = deduplicated.filter(F.size("weights") > 0).withColumn(
        "weights",
        F.when(F.size("weights") == 1, F.concat(clamped, clamped)).otherwise(clamped),
    )

    def add_area(areas: Column, index: Column) -> Column:
        return F.array_append(
            areas,
            areas[index - 1]
            + (F.get("weights", index - 1) + F.get("weights", index)) / 2,
        )

    steps = F.size("weights") - 1
    df = valid_schedules.withColumn(
        "areas", F.aggregate(F.sequence(F.lit(1), steps), F.array(F.lit(0.0)), add_area)
    )
    return df.withColumn("weight", F.get("areas", steps) / steps)


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget in proportion to weight, redistributing any excess until no source exceeds its cap."""
    sources, metrics = materialize_and_measure(sources, words=F.sum("source_size"))
    cap = F.col("source_size") * max_epochs
    word_budget = budget * (metrics["words"] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        spent, weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_words_per_weight = (word_budget - (spent or 0)) / weight if weight else 0
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _position(fraction: Column) -> Column:
    """Return the position where a schedule's cumulative integral reaches ``fraction`` of its total (inverse CDF)."""
    steps = F.size("weights") - 1
    target_area = fraction * F.get("areas", steps)
    step = F.size(F.filter("areas", lambda area: area < target_area)) - 1
    remaining = target_area - F.get("areas", step)
    weight = F.get("weights", step)
    slope = F.get("weights", step + 1) - weight
    # Solve weight * x + slope * x * x / 2 = remaining, in a form that is also valid when the slope is zero.
    step_offset = (
        2
        * remaining
        / (
            weight
            + F.sqrt(F.greatest(weight * weight + 2 * slope * remaining, F.lit(0.0)))
        )
    )
    return (step + step_offset) / steps


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    size: ColumnOrName,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and the ``positions`` of its copies.

    ``schedules`` holds the ``weights`` of each ``source``. The total budget is ``budget`` times the corpus size, and
    each source is capped at ``max_epochs`` times its own size. Whole documents are sampled in an order determined by
    ``doc_id`` and ``seed``, so each source is within half a document of its target and the plan is deterministic.

    A null source is treated like any other. Missing schedules and null or negative weights count as zero weight. Null
    and non-positive sizes become 0, and those rows are not sampled. If a source has several schedules, the maximum is
    used. Rows with the same ``doc_id``, including null, are sampled consecutively, smallest first. The added columns
    replace input columns of the same name. Empty input returns no rows.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    segment_bits = (
        get_task_count(documents.sparkSession) * SEGMENTS_PER_TASK
    ).bit_length()
    packed_df = packed(
        documents,
        F.struct("source").alias("key"),
        F.shiftright(sample_hash, 64 - segment_bits).alias("segment"),
        sample_hash.alias("draw"),
        F.greatest(as_column(size).cast("bigint"), F.lit(0)).alias("size"),
    )
    segments = materialize(
        packed_df.groupBy("key", "segment").agg(F.sum("size").alias("words"))
    )
    sources = segments.groupBy("key").agg(F.sum("words").alias("source_size"))
    weighted_sources = sources.join(
        _integrate_schedules(schedules), "key", "left"
    ).fillna({"weight": 0})
    offsets = running.with_preceding_aggregates(
        segments, ["key"], ["segment"], None, opening=running.total("words")
    )
    allocations = join_lookup(
        offsets, _allocate_budget(weighted_sources, budget, max_epochs), "key"
    )

    window = (
        Window.partitionBy("key", "segment")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        F.coalesce("opening", F.lit(0)) + F.sum("size").over(window) - F.col("size") / 2
    )
    joined = packed_df.join(allocations, ["key", "segment"]).withColumn(
        "middle", midpoint
    )
    epoch_midpoints = F.array(
        *[F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs)]
    )
    sampled = F.filter(
        epoch_midpoints,
        lambda offset: (offset <= F.col("target")) & (F.col("size") > 0),
    )
    plan = joined.withColumn(
        "positions",
        F.transform(sampled, lambda offset: _position(offset / F.col("target"))),
    )
    return restore_input_columns(plan, "size", "source_size", "target", "positions")


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a :func:`plan_mix` result into one row per copy, with its ``epoch``, globally sorted by ``position``.

    Ties are broken by ``doc_id``.
    """
    copies = packed(
        plan, "doc_id", F.posexplode("positions").alias("epoch", "position")
    )
    return restore_input_columns(
        copies.orderBy("position", "doc_id"), "epoch", "position"
    ).drop("positions")


def mix_sources(
    documents: DataFrame, schedules: DataFrame, size: ColumnOrName, **options: float
) -> DataFrame:
    """Return the input rows unchanged, sampled and ordered according to :func:`plan_mix` with ``options``."""
    packed_df = packed(documents, "doc_id", "source", as_column(size).alias("size"))
    return training_order(plan_mix(packed_df, schedules, "size", **options)).select(
        "row.*"
    )
