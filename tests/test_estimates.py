"""Test approximate aggregations and PageRank scores against exact reference calculations."""

from collections import Counter, defaultdict

import numpy
import pytest

from playshelf.plans.activity.estimates import (
    approx_active_players,
    approx_playtime_quantiles,
)
from playshelf.plans.network.games import game_influence_rank
from tests.support import (
    run_reference_sql,
    labels,
    make_playtime_row,
    rows,
    to_epoch_seconds,
    make_details_row,
    write_tables,
)


def test_approx_active_players_are_close_to_exact_counts(spark, tmp_path):
    start = to_epoch_seconds("2025-03-01")
    accounts_by_day = {
        0: range(9000),
        6: range(5000, 14000),
        7: range(3),
        27: range(13000, 20000),
        28: range(2),
        90: range(1),
    }
    playtime = [
        make_playtime_row(account, 10, 1, start + day * 86400)
        for day, accounts in accounts_by_day.items()
        for account in accounts
    ]
    edge_case_rows = [
        make_playtime_row(1, 10, 1, 0),
        make_playtime_row(1, "n/a", 1, start),
        make_playtime_row(1, 10, 1, None),
        *playtime[:500],
    ]
    actual = rows(
        approx_active_players(
            spark, write_tables(tmp_path, bronze_playtime=playtime + edge_case_rows)
        )
    )

    assert len(actual) == len(accounts_by_day)
    for day, (_, _, *estimates) in zip(accounts_by_day, actual):
        exact = [
            len(
                set().union(
                    *[
                        accounts_by_day[other_day]
                        for other_day in accounts_by_day
                        if 0 <= day - other_day < window_days
                    ]
                )
            )
            for window_days in (1, 7, 28)
        ]
        assert estimates == pytest.approx(exact, rel=0.05)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    minutes = numpy.random.default_rng(1).lognormal(6, 2, 30_000).astype(int) + 1
    playtime = [
        make_playtime_row(account, 10, value, 5)
        for account, value in enumerate(minutes)
    ]
    edge_case_rows = [
        make_playtime_row(-1, 10),
        make_playtime_row(0, 10, 10**9, 4),
        make_playtime_row(1, 20, 42, 5),
    ]
    data_dir = write_tables(
        tmp_path,
        bronze_playtime=playtime + edge_case_rows,
        bronze_details=[make_details_row(1, 10, genres=labels(3, 3))],
    )
    [(genre, count, *estimates), without_genre] = rows(
        approx_playtime_quantiles(spark, data_dir)
    )

    assert (genre, count, without_genre) == (3, len(minutes), (None, 1, 42, 42, 42))
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
        assert estimate in minutes
        assert (
            (minutes < estimate).mean() - 0.005
            <= quantile
            <= (minutes <= estimate).mean() + 0.005
        )


def test_influence_scores_converge_to_page_rank_fixed_point(spark, awkward_data):
    histories = defaultdict(list)
    plays = run_reference_sql("plays", awkward_data).to_pylist()
    for play in sorted(plays, key=lambda play: (play["played_at"], play["appid"])):
        histories[play["account_id"]].append(play["appid"])
    transitions = [
        (source, target)
        for games in histories.values()
        for source, target in zip(games, games[1:])
        if source != target
    ]
    out_degree = Counter(source for source, _ in transitions)
    in_degree = Counter(target for _, target in transitions)

    actual = rows(game_influence_rank(spark, awkward_data))
    scores = {game: score for game, _, score in actual}
    assert [row[:2] for row in actual] == [
        (game, in_degree[game]) for game in sorted(set().union(*histories.values()))
    ]
    teleport = (1 - 0.85 * sum(scores[game] for game in out_degree)) / len(scores)
    next_scores = {
        game: teleport
        + 0.85
        * sum(
            scores[source] / out_degree[source]
            for source, target in transitions
            if target == game
        )
        for game in scores
    }
    assert scores == pytest.approx(next_scores, rel=1e-8)
