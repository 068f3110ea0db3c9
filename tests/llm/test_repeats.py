import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playshelf.llm import anchors, reports, substring_dedup
from playshelf.llm.fm_index import FMIndex, WaveletTree
from playshelf.llm.multikey import sort_strings_with_lcp
from playshelf.llm.substring_dedup import remove_repeated_words
from playshelf.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    generate_overlapping_texts,
    sha256,
    stored,
    table,
    with_conflicting_columns,
    reference_deduplicate_bytes,
    reference_deduplicate_words,
    words,
)
from tests.support import rows

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
sequences = st.lists(st.lists(st.integers(1, 4), max_size=14), min_size=1, max_size=6)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\1", b"\xff", b"sevenxx"]), max_size=6).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_array(strings):
    order, lcp = sort_strings_with_lcp(pa.array(strings))
    expected = sorted(strings)
    assert [strings[i] for i in order] == expected
    assert lcp.tolist() == [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


@hypothesis_settings
@given(sequences, sequences, st.integers(1, 6), st.integers(1, 2))
def test_matching_statistics_return_longest_matches(indexed, queries, limit, min_count):
    text, patterns = (
        [symbol for seq in seqs for symbol in [*seq, 0]] for seqs in (indexed, queries)
    )
    lengths, intervals = FMIndex(np.array(text)).matching_statistics(
        np.array(patterns), limit, min_count
    )

    def is_match(ngram: list[int]) -> bool:
        return (
            0 not in ngram
            and sum(text[i : i + len(ngram)] == ngram for i in range(len(text)))
            >= min_count
        )

    expected = [
        sum(is_match(patterns[i : i + size]) for size in range(1, limit + 1))
        for i in range(len(patterns))
    ]
    assert lengths.tolist() == expected
    ngram_intervals = {
        (tuple(patterns[i : i + limit]), intervals[i])
        for i in np.flatnonzero(lengths == limit)
    }
    assert (
        len(ngram_intervals)
        == len(dict(ngram_intervals))
        == len(set(dict(ngram_intervals).values()))
    )


def test_anchor_runs_are_independent_of_offset_in_batch(monkeypatch):
    monkeypatch.setattr(anchors, "BLOCK_WINDOWS", 17)
    hashes = anchors.mix_hash64(
        np.random.default_rng(2).integers(30, size=240).astype(np.uint64)
    )
    expected = [i + np.argmin(hashes[i : i + 14]) for i in range(40, 221)]
    for offset in range(40):
        runs = anchors.find_anchor_runs(
            hashes[40 - offset :],
            np.array([0, offset, offset + 200]),
            window=20,
            lead=7,
        )
        actual, windows = (
            values[runs.row == 1]
            for values in (runs.anchor + 40 - offset, runs.end - runs.start - 19)
        )
        assert (
            actual.tolist() == sorted(set(expected))
            and np.repeat(actual, windows).tolist() == expected
        )


def test_wavelet_tree_bits_per_symbol_are_close_to_entropy():
    symbols = np.unique(
        np.random.default_rng(1).zipf(1.5, 20_000), return_inverse=True
    )[1]
    probabilities = np.bincount(symbols) / len(symbols)
    assert (
        WaveletTree(symbols).words.nbytes * 8 / len(symbols)
        < 2 - (probabilities * np.log2(probabilities)).sum()
    )


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(2, 10**6), (24, 2500), (200, 10_000)]
)
def test_byte_dedup_matches_brute_force_regardless_of_bucketing(
    spark, window, bucket_bytes
):
    texts = generate_overlapping_texts(window)
    result = remove_repeated_bytes(
        with_conflicting_columns(table(spark, texts)), window, bucket_bytes
    )
    assert rows(result) == reference_deduplicate_bytes(texts, window)


@pytest.mark.parametrize(("window", "hot_copies"), [(1, 1000), (6, 4), (20, 1000)])
def test_word_dedup_matches_brute_force_regardless_of_sharding(
    spark, monkeypatch, window, hot_copies
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 700)
    texts = generate_overlapping_texts(window)
    result = remove_repeated_words(
        with_conflicting_columns(table(spark, texts)), window, hot_copies
    )
    assert rows(result) == reference_deduplicate_words(texts, window)


def test_finds_duplicate_pair_with_one_suffix_per_bucket(spark):
    result = remove_repeated_bytes(
        table(spark, [(1, "<abcdefghi>"), (2, "(abcdefghi)")]), 9, bucket_bytes=1
    )
    assert rows(result.select("kept")) == [(b"()",), (b"<>",)]


def test_handles_null_and_duplicate_ids(spark):
    documents = table(
        spark,
        [
            (None, "a b c d"),
            (7, "x a b c"),
            (8, "p q r"),
            (8, "p q r"),
            (8, "other words"),
        ],
    )
    assert rows(remove_repeated_words(documents, 3).select("doc_id", "kept")) == [
        (7, "x a b c"),
        (8, "other words"),
        (8, "p q r"),
        (8, "p q r"),
        (None, "d"),
    ]
    actual = rows(remove_repeated_bytes(documents, 5).select("doc_id", "kept"))
    assert actual == [
        (7, b"x "),
        (8, b""),
        (8, b""),
        (8, b"other words"),
        (None, b" d"),
    ]


def test_many_duplicate_rows_do_not_cause_join_explosion(spark):
    texts = [(1, random.Random(0).randbytes(150).hex())] * 5000 + [
        (2, "other words " * 10)
    ]
    assert rows(
        remove_repeated_bytes(table(spark, texts))
    ) == reference_deduplicate_bytes(texts, 200)


def test_finds_duplicates_at_end_of_long_texts(spark):
    rng = random.Random(1)
    long_text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(50_000))
    texts = [(1, long_text), (2, f"start {long_text[-400:]}"), (3, "ha " * 20_000)]
    assert rows(
        remove_repeated_bytes(table(spark, texts))
    ) == reference_deduplicate_bytes(texts, 200)
    assert rows(
        remove_repeated_words(table(spark, texts))
    ) == reference_deduplicate_words(texts, 20)


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_null_text(spark, operator):
    assert rows(operator(table(spark, []))) == []
    assert [row[:3] for row in rows(operator(table(spark, [(1, None)])))] == [
        (1, 0, [])
    ]


def test_dedup_reports_match_reference(spark, sample_data):
    texts = stored(sample_data, "documents", "doc_id", "text")
    assert rows(reports.repeated_bytes(spark, sample_data)) == [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in reference_deduplicate_bytes(texts, 200)
    ]
    assert rows(reports.repeated_words(spark, sample_data)) == [
        (doc_id, size, size - len(words(deduped)), sha256(deduped))
        for doc_id, size, _, deduped in reference_deduplicate_words(texts, 20)
    ]
