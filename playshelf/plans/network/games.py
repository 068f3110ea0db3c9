"""Game graphs: families from store links, and PageRank from player transitions between games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.lists import distinct_integers
from playshelf.operators import running
from playshelf.operators.graphs import connected_components, page_rank
from playshelf.operators.joins import join_lookup
from playshelf.operators.totals import with_group_totals
from playshelf.plans.entities import (
    HOLDING_KEY,
    current_documents,
    find_hot_accounts,
    get_play_readings,
)
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize


def build_family_edges(games: DataFrame) -> DataFrame:
    """Build edges between games with store documents. Bundle members link to their lowest appid, not pairwise."""
    add_ons, demos = (
        games.select("appid", F.explode(name).alias("other"))
        for name in ("dlc", "demos")
    )
    direct_edges = join_lookup(
        add_ons.union(demos),
        games.select(F.col("appid").alias("other")),
        "other",
        "left_semi",
    )
    bundle_members = games.select("appid", F.explode("packages").alias("package"))
    bundle_edges = with_group_totals(bundle_members, ["package"], other=F.min("appid"))
    return direct_edges.unionByName(bundle_edges.select("appid", "other"))


def assign_families(details: DataFrame) -> DataFrame:
    """Return each game's family ID (the lowest appid in its connected component) and family size."""
    id_paths = {"dlc": "dlc", "demos": "demos.appid", "packages": "packages"}
    games = materialize(
        current_documents(details).select(
            "appid",
            *[distinct_integers(path).alias(name) for name, path in id_paths.items()]
        )
    )
    components = connected_components(build_family_edges(games)).withColumnRenamed(
        "node", "appid"
    )
    family_id = F.coalesce("component", "appid").alias("family_id")
    members = games.join(components, "appid", "left").select("appid", family_id)
    return with_group_totals(members, ["family_id"], family_size=F.count("*"))


def _with_previous_game(readings: DataFrame, hot: bool) -> DataFrame:
    """Deduplicate plays and add ``source``, the appid of the account's previous play."""
    plays = readings.select(*HOLDING_KEY, "played_at").distinct()
    time_bucket = running.minute(F.timestamp_seconds("played_at")) if hot else None
    return running.with_preceding_aggregates(
        plays,
        ["account_id"],
        ["played_at", "appid"],
        time_bucket,
        source=running.last_non_null("appid"),
    )


def compute_game_pagerank(playtime: DataFrame) -> DataFrame:
    """Compute each played game's weighted in-degree and PageRank over the switches between consecutive plays."""
    transitions = find_hot_accounts(playtime).apply(
        _with_previous_game, get_play_readings(playtime)
    )
    edges = materialize(
        transitions.groupBy("source", F.col("appid").alias("target")).agg(
            F.count("*").alias("weight")
        )
    )
    is_switch = F.col("source") != F.col("target")
    nodes = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum(F.when(is_switch, F.col("weight")).otherwise(0)).alias("switches_in")
    )
    return page_rank(nodes, edges.filter(is_switch)).withColumnRenamed("node", "appid")


def game_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group games into families connected by add-ons, demos and bundles.

    Links are transitive, so a franchise can be reported as a single unit. Returns one row per game with a store
    document, with its family ID (the lowest appid in the family) and family size.
    """
    return assign_families(Dataset(spark, data_dir).details)


def game_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by how strongly they attract players from other games.

    A switch is two consecutive plays of different games. Returns one row per played game with its incoming switch count
    and PageRank ``score``. Scores sum to 1.
    """
    return compute_game_pagerank(Dataset(spark, data_dir).playtime)
