import zlib

import numpy as np
import pytest

from playshelf.llm import language, reports
from playshelf.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.support import stored, table, with_conflicting_columns
from tests.support import rows

LABELLED_SCHEMA = "lang string, text string"
TRAINING_SAMPLES = [
    ("en", "the cat and the dog"),
    ("ru", "кошка и собака"),
    (None, "zzz"),
    ("xx", None),
    ("und", "qqq"),
]


def test_predicts_language_of_held_out_documents(spark, sample_data):
    labels = dict(stored(sample_data, "documents", "doc_id", "lang"))
    actual = rows(reports.document_languages(spark, sample_data))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, predicted, _ in actual
                if held_out
            ]
        )
        > 0.95
    )
    assert all(0 <= score <= 1 for *_, score in actual)


def test_handles_edge_case_rows(spark):
    model = train_language_model(table(spark, TRAINING_SAMPLES, LABELLED_SCHEMA))
    assert model.languages == ["en", "ru"]
    mostly_russian = "the dog " * 10_000 + "собака " * 40_000
    texts = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "THE CAT"),
        (4, "THE CAT"),
        (5, mostly_russian),
        (None, "Кошка"),
    ]
    documents = with_conflicting_columns(table(spark, texts))
    actual = rows(
        identify_languages(documents, model).select("doc_id", "lang_pred", "score")
    )
    assert [row[1] for row in actual] == ["und", "und", "und", "en", "en", "ru", "ru"]
    assert [round(row[2]) for row in actual] == [0, 0, 0, 1, 1, 1, 1]
    assert rows(drop_unidentified(documents, model)) == rows(documents)[3:]
    assert rows(identify_languages(table(spark, []), model)) == []


def test_breaks_ties_alphabetically(spark):
    model = train_language_model(
        table(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    assert rows(identify_languages(table(spark, [(1, "same")]), model)) == [
        (1, "same", "a", 0.5)
    ]


def test_training_is_independent_of_block_size_and_partitioning(spark, monkeypatch):
    training_df = table(spark, TRAINING_SAMPLES * 5, LABELLED_SCHEMA)
    baseline_model = train_language_model(training_df.coalesce(1))
    monkeypatch.setattr(language, "BLOCK_CHARACTERS", 7)
    assert np.array_equal(
        train_language_model(training_df).log_probabilities,
        baseline_model.log_probabilities,
    )


def test_empty_model_predicts_undetermined_and_drops_no_rows(spark):
    model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    documents = table(spark, [(1, "text")])
    assert rows(identify_languages(documents, model)) == [(1, "text", "und", 0)]
    assert rows(drop_unidentified(documents, model)) == [(1, "text")]


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 256"):
        train_language_model(
            table(spark, [(str(i), "a") for i in range(300)], LABELLED_SCHEMA)
        )
