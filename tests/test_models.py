"""Tests for the ML jobs: quality on held-out data and absence of target leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy
import pyarrow.parquet as pq
import pytest

from playshelf.plans.models import genres, purchases, recommendations, returns, segments
from playshelf.sources.lakehouse import Lakehouse
from tests.support import (
    at,
    run_reference_sql,
    labels,
    make_playtime_row,
    rows,
    to_epoch_seconds,
    make_details_row,
    write_tables,
)


def read_metrics(spark, folder, table) -> dict:
    return Lakehouse.at(spark, folder.path).read(table).first().asDict()


def area_under_roc(predictions: list[tuple]) -> float:
    positives, negatives = (
        numpy.array([row[3] for row in predictions if row[2] is label])
        for label in (True, False)
    )
    return (numpy.sign(positives[:, None] - negatives).mean() + 1) / 2


def copy_with_altered_future(data_dir: str, path, cutoff: str) -> str:
    """Copy the data, altering playtime rows and dropping details rows ingested at or after the cutoff."""
    playtime, details = (
        pq.read_table(f"{data_dir}/bronze_{name}.parquet").to_pylist()
        for name in ("playtime", "details")
    )
    overrides = {
        "playtime_forever": "77",
        "rtime_last_played": str(to_epoch_seconds(cutoff) - 60),
    }
    return write_tables(
        path,
        bronze_playtime=[
            row | overrides if row["ingested_at"] >= at(cutoff) else row
            for row in playtime
        ],
        bronze_details=[row for row in details if row["ingested_at"] < at(cutoff)],
    )


def test_predicts_unplayed_purchases_without_leakage(
    spark, sample_data, tmp_path, folder
):
    predictions = rows(
        purchases.predict_unplayed_purchases(spark, sample_data, folder.path)
    )
    acquired = [
        row
        for row in run_reference_sql("holdings", sample_data).to_pylist()
        if row["first_ingested_at"] >= at("2025-05-15")
    ]
    assert [row[:3] for row in predictions] == sorted(
        (row["account_id"], row["appid"], row["minutes"] == 0) for row in acquired
    )
    assert area_under_roc(predictions) >= 0.62
    assert read_metrics(spark, folder, purchases.QUALITY)[
        "area_under_roc"
    ] == pytest.approx(area_under_roc(predictions))

    rerun_predictions = rows(
        purchases.predict_unplayed_purchases(
            spark,
            copy_with_altered_future(sample_data, tmp_path / "other", "2025-05-15"),
        )
    )
    assert [row[3] for row in rerun_predictions] == [row[3] for row in predictions]


def test_predicts_return_to_game_without_leakage(spark, sample_data, tmp_path, folder):
    predictions = rows(returns.predict_return_to_game(spark, sample_data, folder.path))
    recently_played, returned = set(), set()
    for row in (
        run_reference_sql("typed_playtime", sample_data)
        .drop_columns(["raw", "minutes"])
        .drop_null()
        .to_pylist()
    ):
        days_since_cutoff = (row["played_at"] - to_epoch_seconds("2025-06-01")) // 86400
        if -28 <= days_since_cutoff < 0 and row["ingested_at"] < at("2025-06-01"):
            recently_played.add((row["account_id"], row["appid"]))
        if 0 <= days_since_cutoff < 14:
            returned.add((row["account_id"], row["appid"]))
    assert [row[:3] for row in predictions] == sorted(
        (*holding, holding in returned) for holding in recently_played
    )
    assert area_under_roc(predictions) >= 0.70
    assert read_metrics(spark, folder, returns.QUALITY)[
        "area_under_roc"
    ] == pytest.approx(area_under_roc(predictions))

    rerun_predictions = rows(
        returns.predict_return_to_game(
            spark,
            copy_with_altered_future(sample_data, tmp_path / "other", "2025-06-01"),
        )
    )
    assert [row[3] for row in rerun_predictions] == [row[3] for row in predictions]


def test_probability_defaults_to_half_without_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, bronze_playtime=[make_playtime_row(1, 10, ingested="2025-06-01")]
    )
    assert rows(purchases.predict_unplayed_purchases(spark, data_dir)) == [
        (1, 10, True, 0.5)
    ]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_recommendations_are_complete_lists_of_unowned_games(
    spark, request, folder, data
):
    data_dir = request.getfixturevalue(data)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_reference_sql("holdings", data_dir).to_pylist():
        (train if row["first_ingested_at"] < at("2025-06-01") else holdout)[
            row["account_id"]
        ].add(row["appid"])
    owner_counts = Counter(game for games in train.values() for game in games)
    games_by_popularity = sorted(
        owner_counts, key=lambda game: (-owner_counts[game], game)
    )

    recs_by_account = defaultdict(list)
    for account, *rec in rows(
        recommendations.recommend_games(spark, data_dir, folder.path, date(2025, 6, 1))
    ):
        recs_by_account[account].append(rec)
    assert recs_by_account.keys() <= train.keys()
    hits = Counter()
    for account, owned in train.items():
        unowned = [game for game in games_by_popularity if game not in owned]
        ranks, games, scores = (
            [rec[n] for rec in recs_by_account[account]] for n in range(3)
        )
        assert ranks == list(range(1, len(unowned[:10]) + 1))
        assert len(set(games) & set(unowned)) == len(games)
        assert scores == sorted(scores, reverse=True)
        hits.update(
            model_hits=len(holdout[account] & set(games)),
            baseline_hits=len(holdout[account] & set(unowned[:10])),
        )
    assert read_metrics(spark, folder, recommendations.QUALITY) == hits
    if len(train) >= 200:
        assert hits["model_hits"] >= 1.1 * hits["baseline_hits"]


def compute_k_means_cost(points, assignment) -> float:
    return sum(
        ((points[assignment == k] - points[assignment == k].mean(axis=0)) ** 2).sum()
        for k in set(assignment)
    )


def reference_k_means(points, seed: int):
    centroids = points[
        numpy.random.default_rng(seed).choice(len(points), 6, replace=False)
    ]
    for _ in range(100):
        assignment = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = numpy.array(
            [points[assignment == k].mean(axis=0) for k in set(assignment)]
        )
    return assignment


def test_segmentation_cost_is_close_to_reference_k_means(spark, sample_data, folder):
    genre_playtime = (
        run_reference_sql("holdings", sample_data)
        .to_pandas()
        .merge(run_reference_sql("game_genres", sample_data).to_pandas())
    )
    minutes = genre_playtime.query("minutes > 0").pivot_table(
        "minutes", "account_id", "genre_id", "sum", fill_value=0
    )
    profiles = minutes.div(minutes.sum(axis=1), axis=0)

    accounts, top_genres, assignment = map(
        numpy.array,
        zip(*rows(segments.player_segments(spark, sample_data, folder.path))),
    )
    assert list(zip(accounts, top_genres)) == list(minutes.idxmax(axis=1).items())
    assert set(assignment) == set(range(6))
    points = profiles.to_numpy()
    assert compute_k_means_cost(points, assignment) <= 1.15 * min(
        compute_k_means_cost(points, reference_k_means(points, seed))
        for seed in range(10)
    )
    for segment, size, genre, share in rows(
        Lakehouse.at(spark, folder.path).read(segments.SEGMENTS)
    ):
        assert (size, share) == (
            (assignment == segment).sum(),
            pytest.approx(profiles[assignment == segment][genre].mean()),
        )


def test_equal_profiles_share_a_segment_even_with_few_accounts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bronze_playtime=[
            make_playtime_row(1, 10, 5, 1),
            make_playtime_row(2, 10, 50, 1),
            make_playtime_row(3, 20, 5, 1),
            make_playtime_row(4, 10),
            make_playtime_row(5, 30, 5, 1),
        ],
        bronze_details=[
            make_details_row(1, 10, genres=labels(2, 1)),
            make_details_row(2, 20, genres=labels(3)),
        ],
    )
    first, second, third = rows(segments.player_segments(spark, data_dir))
    assert [first[:2], second[:2], third[:2]] == [(1, 1), (2, 1), (3, 3)]
    assert first[2] == second[2] != third[2]


def test_suggested_genres_beat_most_frequent_baseline(spark, sample_data, folder):
    true_genres = {
        row["appid"]: row["genre_ids"] or []
        for row in run_reference_sql("current_documents", sample_data).to_pylist()
    }
    predictions = rows(genres.suggest_genres(spark, sample_data, folder.path))
    assert [row[:2] for row in predictions] == sorted(
        (game, bool(ids)) for game, ids in true_genres.items()
    )
    assert all(
        genre is not None and 0 <= confidence <= 1
        for _, _, genre, confidence in predictions
    )

    labelled_count = sum(map(bool, true_genres.values()))
    accuracy = (
        sum(genre in true_genres[game] for game, _, genre, _ in predictions)
        / labelled_count
    )
    baseline = (
        max(Counter(genre for ids in true_genres.values() for genre in ids).values())
        / labelled_count
    )
    assert accuracy >= baseline + 0.1
    assert list(read_metrics(spark, folder, genres.QUALITY).values()) == pytest.approx(
        [labelled_count, accuracy, baseline]
    )


def test_genre_suggestion_excludes_own_labels(spark, tmp_path):
    def get_suggestions(name: str, *details: dict) -> list[tuple]:
        return rows(
            genres.suggest_genres(
                spark, write_tables(tmp_path / name, bronze_details=details)
            )
        )

    other_games = [
        make_details_row(2, 2, name="fast cars", genres=labels(1)),
        make_details_row(3, 3, name="old swords", genres=labels(2)),
    ]
    with_racing_label, with_unique_label = (
        get_suggestions(
            str(genre),
            make_details_row(
                1, 1, about_the_game="<b>Swords</b>", genres=labels(genre)
            ),
            *other_games,
        )
        for genre in (1, 9)
    )
    assert with_racing_label[0] == with_unique_label[0]
    assert with_racing_label[0][2] == 2
    assert get_suggestions(
        "alone", make_details_row(1, 1, genres=labels(4)), make_details_row(2, 2)
    ) == [(1, True, None, 0), (2, False, 4, 1)]
