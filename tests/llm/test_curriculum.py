import itertools
import math
from collections import Counter

import pytest

from playshelf.llm import reports
from playshelf.llm.curriculum import (
    mix_sources,
    plan_mix,
    assign_schedules_round_robin,
    training_order,
)
from playshelf.llm.documents import word_count
from tests.llm.support import stored, table, with_conflicting_columns, words
from tests.support import rows, settings

SIZES_SCHEMA = "doc_id bigint, source string, words bigint"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def test_assigns_schedules_round_robin_in_code_point_order_nulls_last(spark):
    sources = table(spark, zip(["b", None, "😀", "Z", "￿", "b", ""]), "source string")
    assigned = dict(rows(assign_schedules_round_robin(sources, [[5], [2], [1]])))
    assert assigned == {"": [5], "Z": [2], "b": [1], "￿": [5], "😀": [2], None: [1]}


def test_redistributes_excess_from_capped_sources(spark):
    sizes = table(
        spark,
        [(1, "tiny", 10), (2, "small", 100), (3, None, 880), (4, "unlisted", 10)],
        SIZES_SCHEMA,
    )
    schedules = table(
        spark,
        [("tiny", [5]), ("small", [2]), ("small", [1]), (None, [1, None, 3])],
        SCHEDULES_SCHEMA,
    )
    plan = plan_mix(sizes, schedules, "words").selectExpr(
        "doc_id", "target", "size(positions)"
    )
    assert rows(plan) == [(1, 30, 3), (2, 300, 3), (3, 670, 1), (4, 0, 0)]


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    names = ["rising", "falling", "late"]
    sizes = table(
        spark, [(doc_id, names[doc_id % 3], 10) for doc_id in range(300)], SIZES_SCHEMA
    )
    schedules = table(spark, zip(names, [[0, 2], [2, 0], [0, 0, 4]]), SCHEDULES_SCHEMA)
    ordered_rows = (
        training_order(plan_mix(sizes, schedules, "words"))
        .select("source", "position")
        .collect()
    )
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    inverse_cdfs = [
        math.sqrt,
        lambda p: 1 - math.sqrt(1 - p),
        lambda p: (1 + math.sqrt(p)) / 2,
    ]
    for name, inverse_cdf in zip(names, inverse_cdfs):
        expected = [inverse_cdf((i + 0.5) / 100) for i in range(100)]
        assert [
            position for source, position in ordered_rows if source == name
        ] == pytest.approx(expected)


def test_mixing_preserves_values_of_edge_case_rows(spark):
    long_text = "w " * 90_000
    texts = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "a", "y z"),
        (2, "a", None),
        (3, "b", ""),
        (4, None, long_text),
    ]
    documents = with_conflicting_columns(
        table(spark, texts, "doc_id bigint, source string, text string")
    )
    mixed = mix_sources(
        documents, assign_schedules_round_robin(documents, [[1]]), word_count("text")
    )
    assert mixed.columns == documents.columns
    assert Counter(row[:3] for row in rows(mixed)) == {
        (1, "a", "x"): 6,
        (None, "a", "y z"): 3,
        (4, None, long_text): 1,
    }


def test_empty_input_returns_empty_plan(spark):
    assert (
        rows(
            plan_mix(
                table(spark, [], SIZES_SCHEMA),
                table(spark, [], SCHEDULES_SCHEMA),
                "words",
            )
        )
        == []
    )


def test_report_counts_duplicate_rows_and_null_ids_separately(spark, tmp_path):
    texts = [(1, "a", "x y")] * 4 + [(None, "a", "z"), (2, "a", None)]
    table(spark, texts, "doc_id bigint, source string, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = reports.source_mix(spark, str(tmp_path)).select("doc_id", "size", "taken")
    assert rows(report) == [(1, 2, 2)] * 4 + [(2, 0, 0), (None, 1, 1)]


def test_report_meets_targets_regardless_of_partitioning(spark, corpus):
    documents = stored(corpus, "documents", "doc_id", "source", "text")
    sizes = {doc_id: len(words(text)) for doc_id, _, text in documents}
    ids_by_source = {
        name: [doc_id for doc_id, source, _ in documents if source == name]
        for _, name, _ in documents
    }
    totals = {
        name: sum(sizes[doc_id] for doc_id in doc_ids)
        for name, doc_ids in ids_by_source.items()
    }
    weights, low, high = (
        dict(zip(sorted(ids_by_source), itertools.cycle([5, 2, 1]))),
        0,
        sum(sizes.values()),
    )
    for _ in range(100):
        targets = {
            name: min(3 * totals[name], weights[name] * (low + high) / 2)
            for name in ids_by_source
        }
        low, high = (
            ((low + high) / 2, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, (low + high) / 2)
        )

    actual = {row[0]: row for row in rows(reports.source_mix(spark, corpus))}
    for name, doc_ids in ids_by_source.items():
        for doc_id in doc_ids:
            assert actual[doc_id][1:4] == (
                sizes[doc_id],
                totals[name],
                pytest.approx(targets[name]),
            )
            assert actual[doc_id][4] <= 3 * sizes[doc_id]
        assert (
            abs(sum(actual[doc_id][4] for doc_id in doc_ids) - targets[name])
            <= max(map(sizes.get, doc_ids)) / 2
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert rows(reports.source_mix(spark, corpus)) == list(actual.values())
