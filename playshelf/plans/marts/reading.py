"""Read the playtime, genre and category marts in a deterministic order for pagination."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.operators import running
from playshelf.operators.totals import with_row_number
from playshelf.plans.marts import gold
from playshelf.sources.lakehouse import Lakehouse

# Maps each mart to the job that builds it and its source-to-output column mapping.
MARTS = {
    gold.PLAYTIME: (
        gold.gold_playtime,
        {"appid": "appid", "playtime_forever": "hours"},
    ),
    gold.GENRES: (gold.gold_genres, {"genres": "label", "playtime_total": "hours"}),
    gold.CATEGORIES: (
        gold.gold_categories,
        {"categories": "label", "playtime_total": "hours"},
    ),
}
# An account's rows are numbered in segments of this many positions, bounding partition size for skewed accounts.
POSITIONS_PER_SEGMENT = 10_000_000


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add row numbers per ``mart`` and per account within it, by ``hours`` descending with nulls always last."""
    sort_keys = {
        "no_hours": F.col("hours").isNull(),
        "fewer_hours": -F.col("hours"),
        "account_id": F.col("account_id"),
        "appid": F.col("appid"),
        "no_label": F.col("label").isNull(),
        "label": F.col("label"),
    }
    numbered = with_row_number(
        df.withColumns(sort_keys), list(sort_keys), "position", ["mart"]
    )
    segment = F.floor(F.col("position") / POSITIONS_PER_SEGMENT)
    with_counts = running.with_preceding_aggregates(
        numbered, ["mart", "account_id"], ["position"], segment, earlier=running.count()
    )
    account_position = (F.coalesce("earlier", F.lit(0)) + 1).alias("account_position")
    return with_counts.select(
        "mart", "position", "account_id", account_position, "appid", "label", "hours"
    )


def read_marts_in_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    account_id: int | None = None,
) -> DataFrame:
    """Read the playtime, genre and category marts, sorted by hours descending.

    Marts are read from the output directory; any that are missing are built first. Returns the sorted rows, optionally
    filtered to ``account_id``. ``position`` (per mart) and ``account_position`` (per mart and account) have no gaps
    or ties, so paginating on them never repeats or skips a row.
    """
    lake, mart_dfs = Lakehouse.at(spark, out_dir), []
    for table, (build, column_mapping) in MARTS.items():
        if not lake.has(table):
            build(spark, data_dir, lake.root.path)
        df = lake.last_written(table).select(
            F.lit(f"{table.layer}_{table.name}").alias("mart"),
            "account_id",
            *column_mapping,
        )
        mart_dfs.append(df.withColumnsRenamed(column_mapping))
    numbered = with_row_numbers(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            mart_dfs,
        )
    )
    filtered = (
        numbered
        if account_id is None
        else numbered.filter(F.col("account_id") == account_id)
    )
    return filtered.orderBy("mart", "position")
