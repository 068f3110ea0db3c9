"""Detection and separate processing of hot keys, which are too large for one task.

Skew-safe transformations need several shuffles, because they must never put a hot key in a single partition. Other
keys need only one: once the data is partitioned by key, aggregates and windows on that key need no further shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.session import get_task_count

# Rows are counted in this many hash buckets per task, which keeps the aggregation small at any key cardinality.
BUCKETS_PER_TASK = 16


class HotKeys:
    """Detects values of ``key`` that exceed one task's share of a table's rows by scanning that column."""

    def __init__(self, df: DataFrame, key: str):
        num_tasks = get_task_count(df.sparkSession)
        self.key = key
        self.bucket = F.pmod(F.xxhash64(key), F.lit(num_tasks * BUCKETS_PER_TASK))
        # The first row is the grand total. Fewer than ``num_tasks`` buckets can each exceed one task's share of it.
        bucket_counts_df = (
            df.select(self.bucket.alias("bucket")).rollup("bucket").count()
        )
        top_buckets = bucket_counts_df.orderBy(F.desc("count"), "bucket").take(
            num_tasks
        )
        self.hot_buckets = [
            bucket
            for bucket, count in top_buckets[1:]
            if count * num_tasks > top_buckets[0]["count"]
        ]

    def apply(
        self, transform: Callable[[DataFrame, bool], DataFrame], df: DataFrame
    ) -> DataFrame:
        """Apply a per-key transformation to a DataFrame derived from the scanned table.

        ``transform(df, hot)`` receives the non-hot keys already partitioned by key. If there are hot keys, it is
        called again with those rows, without repartitioning, and must not shuffle an entire key to one task.
        """
        if not self.hot_buckets:
            return transform(df.repartition(self.key), False)
        is_hot = self.bucket.isin(self.hot_buckets)
        non_hot_df = transform(df.filter(~is_hot).repartition(self.key), False)
        return non_hot_df.unionByName(transform(df.filter(is_hot), True))
