import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playshelf.llm import inner_products, reports
from playshelf.llm.inner_products import top_inner_products
from tests.llm.support import stored, table, with_conflicting_columns
from tests.support import rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int = 10
) -> list[tuple]:
    top_k = []
    for query_id, query in sorted(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in candidates
            if vec_id != query_id
        ]
        top_k += [
            (query_id, rank, vec_id, -neg_dot)
            for rank, (neg_dot, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return top_k


def generate_skewed_vectors(count: int) -> list[tuple]:
    rng = np.random.default_rng(3)
    matrix = (
        rng.normal(size=(count, 12))
        * 0.7 ** np.arange(12)
        * rng.lognormal(3, 1, (count, 1))
    )
    return list(enumerate(matrix.astype(int).tolist()))


@pytest.mark.parametrize("block_components", [500, 10**6])
def test_top_k_matches_brute_force_with_many_ties(spark, block_components):
    vectors = generate_skewed_vectors(600)
    vectors += [(vec_id, vectors[7][1]) for vec_id in range(600, 900)] + [
        (903, [0] * 12),
        (910, [90]),
        (917, []),
    ]
    invalid_rows = [(None, [9] * 12), (1001, None), (1008, [1, None])]
    df = with_conflicting_columns(
        table(spark, vectors + vectors[:50] + invalid_rows, VECTORS_SCHEMA)
    )
    result = top_inner_products(df.filter("vec_id % 7 = 0"), df, 10, block_components)
    assert rows(result) == brute_force_top_k(
        [row for row in vectors if row[0] % 7 == 0], vectors
    )


def test_bounds_prune_most_pairs_before_scoring(monkeypatch):
    ids, vectors = zip(*generate_skewed_vectors(5000))
    block = inner_products._VectorBlock(
        pa.table({"vec_id": ids, "vector": vectors}), np.hsplit(np.eye(12), [2, 4])
    )
    score_fn, pair_counts = inner_products._scores, []
    monkeypatch.setattr(
        inner_products,
        "_scores",
        lambda *args: pair_counts.append(len(args[1])) or score_fn(*args),
    )
    inner_products._top_k_candidates(block, np.arange(0, 5000, 100), block, 10)
    assert sum(pair_counts) < 0.05 * 50 * 5000


def test_large_scores_are_exact_and_saturate_at_int64_limits(spark):
    df = table(
        spark,
        enumerate([[2**40, 1], [2**22, 1], [2**22, 2], [2**40, 0], [-(2**40), 0]]),
        VECTORS_SCHEMA,
    )
    actual = rows(
        top_inner_products(df.filter("vec_id = 0"), df).select(
            "rank", "vec_id", "score"
        )
    )
    assert actual == [
        (1, 3, 2**63 - 1),
        (2, 2, 2**62 + 2),
        (3, 1, 2**62 + 1),
        (4, 4, -(2**63)),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert (
        rows(top_inner_products(single_row_df, empty_df))
        == rows(top_inner_products(empty_df, single_row_df))
        == []
    )


def test_report_quantizes_with_floor_and_skips_non_finite_embeddings(
    spark, corpus, tmp_path
):
    embeddings = stored(corpus, "embeddings", "vec_id", "embedding")
    invalid = [
        (-100 * n, [x] * 64)
        for n, x in enumerate([math.nan, math.inf, -math.inf, None], 1)
    ] + [(-500, None)]
    ids, vectors = zip(*embeddings, *invalid)
    input_table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(input_table, tmp_path / "embeddings.parquet")
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in embeddings
    ]
    assert rows(reports.nearest_embeddings(spark, tmp_path)) == brute_force_top_k(
        [row for row in quantized if row[0] % 100 == 0], quantized
    )
