import itertools
import random

import pytest

from playshelf.llm import reports
from playshelf.llm.simhash import (
    FINGERPRINT_MASK,
    build_chain_filters,
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_groups,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    components,
    find_near_duplicate_groups,
    generate_overlapping_texts,
    simhash,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import rows


def passes_chain_filter(diff_mask: int, chain) -> bool:
    return not diff_mask & chain.key and all(
        (diff_mask & mask).bit_count() <= limit for mask, limit in chain.prefixes
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_chain_filters_cover_all_differences_within_hamming_distance(distance):
    chains = build_chain_filters(FINGERPRINT_MASK, distance)
    for bits in itertools.combinations(range(64), distance):
        assert any(
            passes_chain_filter(sum(1 << bit for bit in bits), chain)
            for chain in chains
        )


def test_prefix_distance_limits_prune_candidates_with_same_key():
    chain = build_chain_filters(FINGERPRINT_MASK, 2)[0]
    over_limit_diff = 0b11 << 40
    assert not over_limit_diff & chain.key and not passes_chain_filter(
        over_limit_diff, chain
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_skewed_buckets_preserve_connected_components_with_few_edges(spark, distance):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(12 + 3 * distance) << 20 | 5 for _ in range(1200)}
    edges = rows(
        build_fingerprint_edges(
            table(spark, zip(fingerprints), "fingerprint bigint"), distance
        )
    )
    expected = find_near_duplicate_groups(
        dict(zip(fingerprints, fingerprints)), distance
    )
    assert 50 < len(set(expected.values())) < len(fingerprints) - 50
    assert components(fingerprints, edges) == expected
    assert len(edges) < len(fingerprints) * len(
        build_chain_filters(FINGERPRINT_MASK, distance)
    )


def test_groups_match_brute_force_on_edge_case_texts(spark):
    texts = [
        *generate_overlapping_texts(4),
        (2000, "ÉTÉ Two"),
        (2001, "ÉtÉ\ttwo"),
        (2002, "very very long " * 30_000 + "end"),
    ]
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts}
    actual = rows(simhash_groups(with_conflicting_columns(table(spark, texts))))
    assert {
        doc_id: fingerprint & FINGERPRINT_MASK for doc_id, fingerprint, _ in actual
    } == fingerprints
    assert {
        doc_id: component for doc_id, _, component in actual
    } == find_near_duplicate_groups(fingerprints)


def test_keeps_one_unchanged_row_per_group(spark):
    texts = [
        (None, "a b c"),
        (5, "A  b c"),
        (5, "A  b c"),
        (6, "a b c"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    deduped = drop_near_duplicates(with_conflicting_columns(table(spark, texts)))
    assert rows(deduped) == [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS))
        for row in [(5, "A  b c"), (8, None), (None, "alone")]
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash_groups(table(spark, []))) == []


def test_near_duplicate_report_matches_reference(spark, corpus):
    fingerprints = {
        doc_id: simhash(text)
        for doc_id, text in stored(corpus, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in sorted(
            find_near_duplicate_groups(fingerprints).items()
        )
    ]
    assert rows(reports.near_duplicate_groups(spark, corpus)) == expected
