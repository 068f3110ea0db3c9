"""Charts of games, from which each account is offered the best that it does not own yet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.operators import running
from playshelf.operators.joins import join_lookup
from playshelf.operators.ranking import top_per_key
from playshelf.plans.entities import HOLDING_KEY


def with_chart_rank(
    games: DataFrame, chart: str, order: Sequence[str], segment: Column
) -> DataFrame:
    """Add ``ahead``: how many games of the same ``chart`` come earlier in ``order``."""
    counted = running.with_preceding_aggregates(
        games, [chart], order, segment, ahead=running.count()
    )
    return counted.fillna(0, "ahead")


def top_unowned_games(
    owned: DataFrame, accounts: DataFrame, games: DataFrame, chart: str, count: int
) -> DataFrame:
    """The first ``count`` of the ranked ``games`` in each account's ``chart`` that it does not own, by ``place``.

    ``accounts`` says how many games each has ``owned``. What it lacks must be among the first ``owned + count``
    of its chart, so only those are looked at, and the work follows the holdings instead of accounts times games.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.col("owned") + count - 1)).alias("ahead")
    # As the outer side, the exploded rows cannot be taken for small and broadcast.
    looks = join_lookup(
        accounts.select("account_id", chart, ahead), games, [chart, "ahead"]
    )
    unowned = looks.join(owned, HOLDING_KEY, "left_anti")
    return top_per_key(unowned, ["account_id"], ["ahead"], count).dropna(subset="appid")
