"""Skew-tolerant joins. A side is broadcast only if its size is measured or bounded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playshelf.operators import running
from playshelf.session import get_task_count
from playshelf.sources.scratch import materialize

# Tens of megabytes for rows with one or two numeric columns.
MAX_BROADCAST_ROWS = 2_000_000
# Salt buckets are hash-partitioned, so each task needs several to balance the load.
SLICES_PER_TASK = 32


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join skewed facts to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
    A lookup that was just aggregated by the join key does not, which would leave the hot key in a single task.
    Rebalancing the lookup, the smaller side, adds the required shuffle.
    """
    return facts.join(lookup.hint("rebalance"), on, how)


def join_bounded_lookup(
    facts: DataFrame, lookup: DataFrame, on: str, most_rows: int, how: str = "left"
) -> DataFrame:
    """Join a narrow lookup table known to have at most ``most_rows`` rows, broadcasting it if small enough.

    Without a hint, Spark shuffles the facts before it knows the size of a computed lookup.
    """
    if most_rows <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup), on, how)
    return join_lookup(facts, lookup, on, how)


def join_salted(
    facts: DataFrame, lookup: DataFrame, key: str, first: str | None = None
) -> DataFrame:
    """Left-join with salting, so that high fan-out output is balanced across tasks and clustered by key.

    AQE detects skew from input size, so it splits such a join too late. Each key instead gets salt buckets in
    proportion to its share of the facts, and its lookup rows are replicated to every bucket. A bucket's rows are
    contiguous within their partition. ``first`` optionally names a column that flags the first fact in each bucket.
    """
    n_tasks = get_task_count(facts.sparkSession)
    key_counts = materialize(facts.groupBy(F.col(key).alias("_key")).count())
    key_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        "_key", F.ceil(key_fraction * (n_tasks * SLICES_PER_TASK)).alias("_slices")
    )
    # Safe to broadcast: the fractions sum to one, so fewer than n_tasks * SLICES_PER_TASK keys need multiple salts.
    hot_keys = F.broadcast(salt_counts.filter("_slices > 1"))
    n_salts = F.coalesce("_slices", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.join(hot_keys, F.col(key).eqNullSafe(F.col("_key")), "left")
        return joined.select(*rows.columns, salt.alias("_salt")).repartition(
            n_tasks, key, "_salt"
        )

    # Round-robin salting spreads even duplicate rows. Sorting keeps the assignment deterministic on task retry.
    sorted_facts = facts.sortWithinPartitions(
        F.xxhash64(*facts.columns, *map(F.isnull, facts.columns))
    )
    salted_facts = add_salt(sorted_facts, F.monotonically_increasing_id() % n_salts)
    if first:
        row_number = F.row_number().over(Window.partitionBy(key, "_salt").orderBy(key))
        salted_facts = salted_facts.withColumn(first, row_number == 1)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_facts.join(
        replicated_lookup.hint("merge"), [key, "_salt"], "left"
    ).drop("_salt")


def join_group_values(
    facts: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group values to each row, using a null-safe match on ``keys``."""
    group_key = F.struct(*keys)
    lookup = groups.withColumn("_group", group_key).drop(*keys)
    return join_lookup(
        facts.withColumn("_group", group_key), lookup, "_group", "inner"
    ).drop("_group")


def anti_join_existing(
    rows: DataFrame, existing: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Keys containing a null never match, so their rows are kept."""
    return rows.join(existing.select(*keys), keys, "left_anti")


def join_as_of(
    facts: DataFrame, timeline: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Join each fact to the ``timeline`` row with the same key and the latest ``since`` at or before its ``at``.

    ``timeline`` must be unique by key and ``since``. Facts that predate it get nulls. The distinct fact
    timestamps are unioned and sorted with the timeline, so a fact never joins to more than one timeline row.
    """
    value_cols = [name for name in timeline.columns if name != key]
    entries = timeline.select(
        key,
        F.col(since).alias(at),
        F.lit(False).alias("_asks"),
        F.struct(*value_cols).alias("_entry"),
    )
    fact_times = facts.select(key, at).distinct().withColumn("_asks", F.lit(True))
    forward_filled = running.with_preceding_aggregates(
        entries.unionByName(fact_times, allowMissingColumns=True),
        [key],
        [at, "_asks"],
        running.minute(at),
        _found=running.last_non_null("_entry"),
    )
    return join_lookup(
        facts, forward_filled.filter("_asks").select(key, at, "_found.*"), [key, at]
    )
