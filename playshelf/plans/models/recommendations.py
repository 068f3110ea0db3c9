"""Recommend games for each account.

Accounts are grouped into clusters (the ``taste`` column) by label propagation: each game has an
affinity for the clusters that are overrepresented among its owners, and each account is reassigned to
the cluster with the highest total affinity across its games. An account is then recommended the most
owned games in its cluster. Every step is linear in the number of holdings; no account is scored
against the whole catalogue, and games are never compared pairwise.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.times import start_of_day
from playshelf.operators.joins import join_lookup
from playshelf.plans.charts import top_unowned_games, with_chart_rank
from playshelf.plans.entities import HOLDING_KEY, parse_playtime_readings
from playshelf.plans.models.scoring import report_metrics
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse, Table
from playshelf.sources.scratch import materialize, materialize_and_measure

RECOMMENDATIONS = Table(
    "gold", "recommendations", "The games that each account should get next, in order"
)
QUALITY = Table(
    "gold",
    "recommendations_quality",
    "Later acquisitions that the model and a popularity chart foresaw",
)

CLUSTER_COLUMNS = [f"taste_{cluster_id}" for cluster_id in range(12)]
NUM_ITERATIONS = 5
# Pseudo-count, in owners, that shrinks a game's cluster affinities towards zero.
PRIOR_OWNERS = 5
# In a cluster's ranking, an owner in that cluster is weighted this many times as much as an owner overall.
OWN_CLUSTER_WEIGHT = 100


def _count_owners_by_cluster(clustered_holdings: DataFrame) -> DataFrame:
    counts = [
        F.expr(f"count_if(taste = {cluster_id}) AS {name}")
        for cluster_id, name in enumerate(CLUSTER_COLUMNS)
    ]
    return clustered_holdings.groupBy("appid").agg(
        F.count("*").alias("owners"), *counts
    )


def _reassign_clusters(holdings: DataFrame, clustered_holdings: DataFrame) -> DataFrame:
    games, holding_counts = materialize_and_measure(
        _count_owners_by_cluster(clustered_holdings),
        **{name: F.sum(name) for name in CLUSTER_COLUMNS},
    )
    cluster_sizes = [(holding_counts[name] or 0) + 1 for name in CLUSTER_COLUMNS]
    affinity_exprs = []
    for name, size in zip(CLUSTER_COLUMNS, cluster_sizes):
        share = size / sum(cluster_sizes)
        excess = f"({name} - owners * {share}D) / (owners + {PRIOR_OWNERS})"
        # Scale by 1e6 to integers so the sums below do not depend on summation order.
        affinity_exprs.append(f"bigint({excess} * {1e6 / math.sqrt(share)}D) AS {name}")
    cluster_scores = F.expr(
        f"array({', '.join(f'sum({name})' for name in CLUSTER_COLUMNS)})"
    )
    by_account = join_lookup(
        holdings, games.selectExpr("appid", *affinity_exprs), "appid"
    ).groupBy("account_id")
    return by_account.agg(
        (F.array_position(cluster_scores, F.array_max(cluster_scores)) - 1).alias(
            "taste"
        ),
        F.count("*").alias("owned"),
    )


def _get_top_unowned_games(
    holdings: DataFrame, accounts: DataFrame, game_scores: DataFrame, count: int
) -> DataFrame:
    """Return each account's top ``count`` unowned games by ``score`` within its ``taste`` cluster."""
    # Scores are counts, so they have low cardinality and many ties; split tied rows into appid ranges to limit skew.
    segment = F.struct("descending", F.shiftright("appid", 16))
    ranked_games = with_chart_rank(
        game_scores.withColumn("descending", -F.col("score")),
        "taste",
        ["descending", "appid"],
        segment,
    )
    top_games = top_unowned_games(holdings, accounts, ranked_games, "taste", count)
    return top_games.select(
        "account_id", "place", "appid", F.col("score").cast("double")
    )


def recommend_by_cluster(holdings: DataFrame, count: int) -> DataFrame:
    """Recommend games scored by owner count in the account's cluster, plus a small overall popularity term."""
    clustered_holdings = holdings.withColumn(
        "taste", F.pmod(F.xxhash64("account_id"), F.lit(len(CLUSTER_COLUMNS)))
    )
    for _ in range(NUM_ITERATIONS - 1):
        clustered_holdings = join_lookup(
            holdings, _reassign_clusters(holdings, clustered_holdings), "account_id"
        )
    accounts = materialize(_reassign_clusters(holdings, clustered_holdings))
    games = materialize(
        _count_owners_by_cluster(join_lookup(holdings, accounts, "account_id"))
    )
    owner_counts = games.select(
        "appid", "owners", F.posexplode(F.array(*CLUSTER_COLUMNS)).alias("taste", "own")
    )
    score = F.col("own") + F.col("owners") / OWN_CLUSTER_WEIGHT
    return _get_top_unowned_games(
        holdings,
        accounts,
        owner_counts.select("taste", "appid", score.alias("score")),
        count,
    )


def recommend_by_popularity(holdings: DataFrame, count: int) -> DataFrame:
    """Recommend the most popular games that each account does not own, as a baseline."""
    single_cluster = holdings.withColumn("taste", F.lit(0))
    accounts = single_cluster.groupBy("account_id", "taste").agg(
        F.count("*").alias("owned")
    )
    return _get_top_unowned_games(
        holdings,
        accounts,
        single_cluster.groupBy("taste", "appid").agg(F.count("*").alias("score")),
        count,
    )


def count_hits(
    acquisitions: DataFrame, model_recs: DataFrame, baseline_recs: DataFrame
) -> DataFrame:
    """Return one row counting the model and baseline recommendations that were later acquired."""
    recommendations = model_recs.withColumn("by_model", F.lit(True)).unionByName(
        baseline_recs.withColumn("by_model", F.lit(False))
    )
    return recommendations.join(acquisitions, HOLDING_KEY, "left_semi").agg(
        F.count_if("by_model").alias("model_hits"),
        F.count_if(~F.col("by_model")).alias("baseline_hits"),
    )


def recommend_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2025, 6, 1),
    count: int = 10,
) -> DataFrame:
    """Recommend to each account the games that are popular in its cluster and that it does not own.

    The model is trained only on rows ingested before ``cut_off``. It is evaluated against a popularity baseline on
    later acquisitions, and the metrics are stored and logged. Returns ``count`` games per account, ranked by ``place``.
    """
    lake = Lakehouse.at(spark, out_dir)
    is_before_cut_off = F.min("ingested_at") < start_of_day(cut_off)
    holdings = materialize(
        parse_playtime_readings(Dataset(spark, data_dir).playtime)
        .groupBy(*HOLDING_KEY)
        .agg(is_before_cut_off.alias("known"))
    )
    train_df = holdings.filter("known").drop("known")
    recommendations = lake.replace(
        RECOMMENDATIONS, recommend_by_cluster(train_df, count)
    )
    report_metrics(
        lake,
        QUALITY,
        count_hits(
            holdings.filter("NOT known"),
            recommendations,
            recommend_by_popularity(train_df, count),
        ),
    )
    return recommendations
