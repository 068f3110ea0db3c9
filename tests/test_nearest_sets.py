"""Tests for how the nearest-set search partitions its work."""

import re
from random import Random

import pytest

from playshelf.operators import overlap
from tests.support import rows


def make_members_df(spark, sets):
    return spark.createDataFrame(
        [(n, element) for n in sets for element in sets[n]], "set_id long, element long"
    )


def test_pairs_are_counted_without_being_shuffled(spark, monkeypatch, capsys):
    original_materialize = overlap.materialize
    monkeypatch.setattr(
        overlap, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    overlap.nearest_sets(
        make_members_df(spark, {n: range(3) for n in range(20)}), 2, 3
    ).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)", capsys.readouterr().out
    )
    assert shuffle_keys and not any("other_id" in keys for keys in shuffle_keys)


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_finds_all_pairs_with_small_block_and_step_sizes(
    spark, monkeypatch, min_shared
):
    for name, limit in {
        "MIN_BLOCKS": 2,
        "BLOCK_ENTRIES": 300,
        "MEETINGS_PER_STEP": 40,
    }.items():
        monkeypatch.setattr(overlap, name, limit)
    rng = Random(8)
    sets = {n: {0, *rng.sample(range(30), rng.randint(1, 15))} for n in range(-30, 30)}
    overlaps = [
        (left, right, len(sets[left] & sets[right]))
        for left in sets
        for right in sets
        if left != right
    ]
    result_df = overlap.nearest_sets(
        make_members_df(spark, sets), len(sets), min_shared
    )
    assert rows(result_df.select("set_id", "other_id", "shared")) == [
        pair for pair in overlaps if pair[2] >= min_shared
    ]


def test_nulls_do_not_count_as_overlap(spark):
    sets = {1: [7, None], 2: [7, None], 3: [None], None: [7]}
    assert rows(overlap.nearest_sets(make_members_df(spark, sets), 5, 1)) == [
        (1, 1, 2, 1, 1 / 3),
        (2, 1, 1, 1, 1 / 3),
    ]
    assert rows(overlap.nearest_sets(make_members_df(spark, sets), 5, 3)) == []
