"""Set similarity between games (by shared players) and between accounts (by shared games)."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from playshelf.operators.overlap import nearest_sets, similar_sets
from playshelf.plans.entities import is_played, get_owned_games, parse_playtime_readings
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize


def find_similar_games(playtime: DataFrame, top_n: int, min_shared: int) -> DataFrame:
    """Return each game's ``top_n`` most similar games by player overlap."""
    players = (
        parse_playtime_readings(playtime)
        .filter(is_played())
        .select("appid", "account_id")
        .distinct()
    )
    nearest = nearest_sets(
        materialize(players.toDF("set_id", "element")), top_n, min_shared
    )
    return nearest.toDF("appid", "place", "other_appid", "shared_players", "similarity")


def find_similar_accounts(
    playtime: DataFrame, min_similarity: float, min_games: int
) -> DataFrame:
    """Return all account pairs whose libraries meet the size and similarity thresholds, with no false negatives."""
    libraries = materialize(get_owned_games(playtime).toDF("set_id", "element"))
    pairs = similar_sets(
        libraries, Fraction(min_similarity).limit_denominator(), min_games
    )
    return pairs.toDF("account_id", "other_account_id", "shared_games", "similarity")


def co_played_games(
    spark: SparkSession, data_dir: str, count: int = 10, min_shared: int = 3
) -> DataFrame:
    """Build "players of this game also play" recommendations.

    Uses the Jaccard similarity of player sets, so popularity alone does not rank a game highly. Returns up to ``count``
    matches per game, ranked by ``place``, with at least ``min_shared`` players in common. The result is exact.
    """
    return find_similar_games(Dataset(spark, data_dir).playtime, count, min_shared)


def similar_libraries(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6, min_games: int = 5
) -> DataFrame:
    """Find accounts with near-duplicate libraries, which suggest the same owner or similar preferences.

    Uses the Jaccard similarity of owned games. Returns every pair that reaches ``min_similarity`` with at least
    ``min_games`` games each, the smaller account first.
    """
    return find_similar_accounts(
        Dataset(spark, data_dir).playtime, min_similarity, min_games
    )
