import pytest

from playshelf.llm import decontamination, reports
from playshelf.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    reference_contamination,
    generate_overlapping_texts,
    sha256,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    ("window", "shingle", "broadcast_rows"), [(13, 5, 10**6), (4, 2, 40), (13, 5, 0)]
)
def test_overlaps_match_brute_force(
    spark, monkeypatch, window, shingle, broadcast_rows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = generate_overlapping_texts(window)
    items = [
        (item_id, text.upper()[10:300]) for item_id, (_, text) in enumerate(texts[:12])
    ]
    items += [(20, "X"), (20, "X"), (21, None), (22, "?!"), (None, "by Nobody, in")]
    items += [(100, texts[7][1]), (9, "ha " * 20)]
    texts += [(None, "x"), texts[7], (2000, "filler " * 50_000 + "x")]
    documents = with_conflicting_columns(table(spark, texts))
    result = find_contamination(
        documents, table(spark, items, ITEMS_SCHEMA), window, 5, shingle
    )
    assert rows(result) == reference_contamination(texts, items, window)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    texts = [(1, "leak" + " word" * 19), (2, "leak" + " word" * 20), (3, None)]
    result = drop_contaminated(
        with_conflicting_columns(table(spark, texts)),
        table(spark, [(1, "Leak!")], ITEMS_SCHEMA),
    )
    assert rows(result) == [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in texts[1:]
    ]


def test_handles_repeated_ngram_shared_by_many_benchmark_items(spark):
    texts = [(1, "ha " * 20_000), (2, "ha ha")]
    items = [(item_id, "ha " * 13) for item_id in range(5000)]
    assert rows(
        find_contamination(table(spark, texts), table(spark, items, ITEMS_SCHEMA))
    ) == [
        (1, 20_000, 20_000, sorted(map(str, range(5000))), True),
        (2, 2, 0, [], False),
    ]


def test_empty_tables(spark):
    uncontaminated = find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert rows(uncontaminated) == [(1, 2, 0, [], False)]
    assert (
        rows(
            find_contamination(table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA))
        )
        == []
    )


def test_benchmark_overlap_report_matches_reference(spark, corpus):
    expected = reference_contamination(
        stored(corpus, "documents", "doc_id", "text"),
        stored(corpus, "benchmark", "item_id", "text"),
    )
    assert any(contaminated for *_, contaminated in expected)
    assert rows(reports.benchmark_overlap(spark, corpus)) == [
        (
            doc_id,
            total_words,
            matched_words,
            len(item_ids),
            sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, total_words, matched_words, item_ids, contaminated in expected
    ]
