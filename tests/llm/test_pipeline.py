import itertools

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from playshelf.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    find_near_duplicate_groups,
    reference_contamination,
    simhash,
    stored,
)
from tests.support import rows


def copy_corpus(corpus: str, path, documents: pa.Table) -> str:
    pq.write_table(documents, path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{corpus}/benchmark.parquet"), path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus, tmp_path):
    original = pq.read_table(f"{corpus}/documents.parquet")
    long_text = " ".join(reversed(" ".join(original["text"].to_pylist()).split()))
    edge_cases = [
        {"doc_id": -i, "text": text}
        for i, text in enumerate([None, "", "12 34", long_text], 1)
    ] + [{}]
    documents = pa.concat_tables(
        [original, original[:3], pa.Table.from_pylist(edge_cases, original.schema)]
    )
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(name, pa.repeat("mine", len(documents)))
    data_dir = copy_corpus(corpus, tmp_path, documents)
    texts = dict(stored(data_dir, "documents", "doc_id", "text"))

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    identified, deduped, clean, mixed = (
        [doc_id for (doc_id,) in rows(df.select("doc_id"))] for df in results[1:-1]
    )

    assert (
        not {-1, -2, -3, None} & set(identified)
        and -4 in identified
        and len(set(identified)) > 0.95 * len(original)
    )
    assert deduped == sorted(
        set(
            find_near_duplicate_groups(
                {doc_id: simhash(texts[doc_id]) for doc_id in identified}
            ).values()
        )
    )
    overlaps = reference_contamination(
        [(doc_id, texts[doc_id]) for doc_id in deduped],
        stored(corpus, "benchmark", "item_id", "text"),
    )
    assert (
        clean
        == [doc_id for doc_id, *_, contaminated in overlaps if not contaminated]
        != deduped
    )
    assert set(mixed) < set(clean) and len(set(mixed)) < len(mixed)

    training_ids = pa.concat_tables(
        map(pq.read_table, sorted(results[-2].inputFiles()))
    )["doc_id"].to_pylist()
    offsets, token_counts, written_ids = zip(
        *rows(results[-1].select("start", "n_tokens", "doc_id"))
    )
    assert list(written_ids) == training_ids != mixed
    assert offsets == (0, *itertools.accumulate(token_counts[:-1]))


def test_empty_corpus_returns_no_rows(spark, corpus, tmp_path):
    data_dir = copy_corpus(
        corpus, tmp_path, pq.read_table(f"{corpus}/documents.parquet")[:0]
    )
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
