"""Segment accounts by their distribution of playtime across genres."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.operators import running
from playshelf.operators.joins import join_lookup
from playshelf.plans.entities import explode_by_genre, holdings, is_played
from playshelf.session import run_concurrently
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse, Table
from playshelf.sources.scratch import materialize, materialize_and_measure

SEGMENTS = Table(
    "gold",
    "segment_profiles",
    "Each player segment's size and mean share of time per genre",
)

# k-means can converge to a local optimum that merges two clusters, so keep the best of several seeds.
KMEANS_RUNS = 8


def build_genre_profiles(playtime: DataFrame, details: DataFrame) -> DataFrame:
    """Return each account's top genre and playtime share per genre, as a ``shares`` map and a ``features`` array."""
    played = explode_by_genre(holdings(playtime).filter(is_played()), details).dropna(
        subset="genre_id"
    )
    minutes = materialize(
        played.groupBy("account_id", "genre_id").agg(F.sum("minutes").alias("minutes"))
    )
    genres = minutes.select("genre_id").distinct()
    indexed = running.with_preceding_aggregates(
        genres, [], ["genre_id"], running.log_bucket("genre_id"), axis=running.count()
    )
    genre_indices, metrics = materialize_and_measure(
        indexed.fillna(0), genres=F.count("*")
    )
    accounts = (
        join_lookup(minutes, genre_indices, "genre_id")
        .groupBy("account_id")
        .agg(
            F.max_by("genre_id", F.struct("minutes", -F.col("genre_id"))).alias(
                "top_genre_id"
            ),
            F.collect_list(F.struct("genre_id", "axis", "minutes")).alias("genres"),
            F.sum("minutes").alias("total"),
        )
    )
    shares = F.transform(
        "genres.minutes", lambda genre_minutes: genre_minutes / F.col("total")
    )
    shares_by_index = F.map_from_arrays("genres.axis", shares)
    feature_indices = F.sequence(F.lit(0), F.lit(metrics["genres"] - 1))
    return accounts.select(
        "account_id",
        "top_genre_id",
        F.map_from_arrays("genres.genre_id", shares).alias("shares"),
        F.transform(
            feature_indices,
            lambda i: F.coalesce(F.try_element_at(shares_by_index, i), F.lit(0.0)),
        ).alias("features"),
    )


def assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Assign each profile a ``segment`` using the k-means model with the lowest training cost."""
    profiles, metrics = materialize_and_measure(profiles, accounts=F.count("*"))
    if not metrics["accounts"] or num_segments == 1:
        return profiles.withColumn("segment", F.lit(0)).drop("features")
    training_data = profiles.withColumn("features", array_to_vector("features"))

    def fit_kmeans(seed: int):
        return KMeans(
            k=num_segments, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment"
        ).fit(training_data)

    # Persist once; otherwise each fit reads and caches its own copy of the training data.
    training_data.persist()
    try:
        models = run_concurrently(profiles.sparkSession, fit_kmeans, range(KMEANS_RUNS))
    finally:
        training_data.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")


def summarize_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's account count and mean playtime share for every genre played in that segment."""
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("accounts"))
    shares = assignments.select(
        "segment", F.explode("shares").alias("genre_id", "share")
    )
    totals = (
        shares.groupBy("segment", "genre_id")
        .agg(F.sum("share").alias("share"))
        .join(sizes, "segment")
    )
    return totals.select(
        "segment",
        "accounts",
        "genre_id",
        (F.col("share") / F.col("accounts")).alias("mean_share"),
    )


def player_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 6
) -> DataFrame:
    """Cluster accounts by their share of playtime per genre.

    Writes each segment's size and mean profile to help interpret the clusters. Returns one row per account that has
    played a game with a genre, with its top genre and segment.
    """
    data = Dataset(spark, data_dir)
    assignments = assign_segments(
        build_genre_profiles(data.playtime, data.details), segments
    )
    Lakehouse.at(spark, out_dir).replace(SEGMENTS, summarize_segments(assignments))
    return assignments.select("account_id", "top_genre_id", "segment")
