"""Tests comparing the generic operators with brute-force reference implementations."""

import statistics
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy
import pytest
from pyspark.sql import functions as F

from playshelf.operators import graphs, joins, overlap, ranking, running, totals
from tests.support import at, rows, settings


def test_preceding_aggregates_match_sequential_scan(spark):
    rng = Random(1)
    data = [
        (rng.choice(["hot", "hot", "cold", None]), step, rng.choice([None, 1, 5, -3]))
        for step in range(300)
    ]
    result_df = running.with_preceding_aggregates(
        spark.createDataFrame(
            rng.sample(data, len(data)), "key string, step int, value int"
        ),
        ["key"],
        ["step"],
        F.floor(F.col("step") / 7),
        before=running.last_non_null("value"),
        lowest=running.least("value"),
        added=running.total("value"),
    )
    expected = []
    for key, step, _ in data:
        preceding = [
            value
            for row_key, row_step, value in data
            if row_key == key and row_step < step and value is not None
        ]
        expected.append(
            (step, preceding[-1], min(preceding), sum(preceding))
            if preceding
            else (step, None, None, None)
        )
    assert rows(result_df.select("step", "before", "lowest", "added")) == expected


def test_latest_keeps_ties_and_drops_duplicates_and_null_timestamps(spark):
    data = [(1, 5, "a"), (1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, None, "d")]
    df = spark.createDataFrame(data, "key int, moment int, value string")
    assert rows(ranking.latest_with_ties(df, ["key"], "moment")) == [
        (1, 5, "a"),
        (1, 5, "b"),
    ]


def test_medians_are_exact(spark):
    rng = Random(2)
    groups = {
        key: [rng.choice([-9, 0, 1, 2, 1000, 10**9]) for _ in range(key or 8)]
        for key in [*range(1, 12), None]
    }
    values_df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key int, value long"
    )
    medians_df = totals.median_from_histogram(
        values_df.groupBy("key", "value").count(), ["key"], "value"
    )
    assert rows(medians_df) == [
        (key, statistics.median(group)) for key, group in groups.items()
    ]


def test_tied_values_share_a_rank(spark):
    df = spark.createDataFrame(
        [(0,), (0,), (9,), (10**12,), (10**12,), (8,)], "value long"
    )
    assert rows(totals.with_global_rank(df, "value")) == [
        (0, 5),
        (0, 5),
        (8, 4),
        (9, 3),
        (10**12, 1),
        (10**12, 1),
    ]


def test_anti_join_keeps_rows_with_null_keys(spark):
    incoming_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, None)], "one int, two string"
    )
    existing_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, None)], "one int, two string"
    )
    assert rows(joins.anti_join_existing(incoming_df, existing_df, ["one", "two"])) == [
        (1, "b"),
        (1, None),
    ]


def test_as_of_join_matches_latest_row_at_or_before_fact_time(spark):
    start = at("2025-01-01")
    microsecond = timedelta(microseconds=1)
    later = start + timedelta(days=400)
    rates_df = spark.createDataFrame(
        [("a", start, 1), ("a", later, 2)], "key string, since timestamp, rate int"
    )
    facts = [
        ("a", start - microsecond),
        ("a", start),
        ("a", start),
        ("a", later - microsecond),
        ("a", later),
        ("b", later),
    ]
    facts_df = spark.createDataFrame(
        [(n, *fact) for n, fact in enumerate(facts)], "n int, key string, at timestamp"
    )
    joined_df = joins.join_as_of(facts_df, rates_df, "key", "at", "since")
    assert [rate for _, rate in rows(joined_df.select("n", "rate"))] == [
        None,
        1,
        1,
        1,
        2,
        None,
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    data = [(n % 3, n * 37 % 500) for n in range(500)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = totals.with_row_number(
            spark.createDataFrame(data, "key int, value int"), ["value"], "n", ["key"]
        )
    expected = [
        (*row, sum(row[0] == key and value <= row[1] for key, value in data))
        for row in sorted(data)
    ]
    assert rows(numbered_df) == expected


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = Random(4).sample(range(-100, 1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )


def test_page_rank_solves_the_linear_system(spark):
    rng, size = Random(5), 30
    # The last five nodes are dangling (no outgoing edges); the final one also has no incoming edges.
    weights = {
        (rng.randrange(size - 5), rng.randrange(size - 1)): rng.randint(1, 9)
        for _ in range(150)
    }
    adjacency = numpy.zeros((size, size))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    expected = numpy.linalg.solve(
        numpy.eye(size) - 0.85 * transition_matrix.T, numpy.full(size, 0.15 / size)
    )

    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    scores_df = graphs.page_rank(spark.range(size).toDF("node"), edges_df)
    assert [score for _, score in rows(scores_df)] == pytest.approx(expected, rel=1e-8)


@pytest.fixture
def sets(monkeypatch) -> dict[int, set[int]]:
    """Build sets with duplicates, near-duplicates and frequent elements, lowering size limits so the data exceeds them."""
    monkeypatch.setattr(overlap, "SLICE_SETS", 5)
    monkeypatch.setattr(overlap, "LARGE_SET", 8)
    rng = Random(6)
    sets_by_id = {
        n: set(rng.sample(range(150), rng.randint(1, 14)))
        | set(range(rng.randrange(5)))
        for n in range(60)
    }
    sets_by_id |= {
        100 + n: sets_by_id[n % 20] ^ set(rng.sample(range(150), rng.randrange(5)))
        for n in range(50)
    }
    return (
        sets_by_id
        | {200 + n: {1, 2, 3, 4, 5} for n in range(12)}
        | {300: {1, 2, 3, 4, 5, 6}, 301: set(range(1, 11))}
    )


def make_members_df(spark, sets):
    return spark.createDataFrame(
        [(n, element) for n in sets for element in sets[n]], "set_id long, element long"
    )


def compute_pairwise_overlaps(sets):
    for left, right in combinations(sorted(sets), 2):
        shared_count = len(sets[left] & sets[right])
        yield left, right, shared_count, Fraction(
            shared_count, len(sets[left] | sets[right])
        )


@pytest.mark.parametrize("common_elements", [0, 70])
@pytest.mark.parametrize("min_shared", [1, 3])
def test_nearest_sets_match_brute_force(spark, sets, min_shared, common_elements):
    rng = Random(7)
    for element in range(1000, 1000 + common_elements):
        for set_id in rng.sample(sorted(sets), rng.randint(30, 100)):
            sets[set_id].add(element)
    neighbors = defaultdict(list)
    for left, right, shared_count, similarity in compute_pairwise_overlaps(sets):
        if shared_count >= min_shared:
            neighbors[left].append((-similarity, right, shared_count))
            neighbors[right].append((-similarity, left, shared_count))
    expected = [
        (left, rank, right, shared_count, float(-neg_similarity))
        for left in sorted(neighbors)
        for rank, (neg_similarity, right, shared_count) in enumerate(
            sorted(neighbors[left])[:4], 1
        )
    ]
    assert (
        rows(overlap.nearest_sets(make_members_df(spark, sets), 4, min_shared))
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(3, 5), 5), (Fraction(1, 4), 1), (Fraction(1), 1)],
)
def test_similar_sets_match_brute_force(spark, sets, threshold, min_size):
    eligible_sets = {
        n: elements for n, elements in sets.items() if len(elements) >= min_size
    }
    expected = [
        (*pair, float(similarity))
        for *pair, similarity in compute_pairwise_overlaps(eligible_sets)
        if similarity >= threshold
    ]
    assert (
        rows(overlap.similar_sets(make_members_df(spark, sets), threshold, min_size))
        == expected
    )
