"""Exact top-k maximum inner product search, with pruning by norms and partial inner products.

Based on Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems". Candidates are scanned by
descending norm, and a query terminates early once the product of the norms falls below its k-th best score. Until
then, the leading coordinates in the SVD basis give a partial inner product, and the Cauchy-Schwarz inequality bounds
the remainder. Only pairs that pass every bound are scored, using integer arithmetic.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.llm.arrays import Batches
from playshelf.operators.ranking import top_per_key

# A task searches a block of queries against a block of candidates, each with about this many components.
BLOCK_COMPONENTS = 1 << 21
# Limits the rotation matrix, which is collected and broadcast, to 128 MB.
MAX_DIMENSIONS = 4096
QUERIES_PER_STEP = 256
CANDIDATES_PER_STEP = 512
# Bounds are checked once the partial sums cover these fractions of the candidates' total squared norm.
ENERGY_STAGES = (0.6, 0.9)
# Bounds are relaxed by this fraction of the product of the two norms, well above double-precision rounding error.
ROUNDING_TOLERANCE = 1e-9
SCORE_LIMITS = np.iinfo(np.int64)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda component: component.isNotNull()
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _compute_svd_rotation(candidates: DataFrame, dimensions: int) -> list[np.ndarray]:
    """Return the right singular vectors by descending singular value, as one matrix per stage plus the remainder."""

    def compute_gram(batches: Batches) -> Batches:
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dimensions).astype(np.float64)
            gram += matrix.T @ matrix
        cells = np.flatnonzero(gram)
        yield pa.record_batch({"cell": cells, "value": gram.flat[cells]})

    sums = (
        candidates.mapInArrow(compute_gram, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.zeros((dimensions, dimensions))
    gram.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    basis, energies, _ = np.linalg.svd(gram)
    return np.hsplit(
        basis,
        np.searchsorted(np.cumsum(energies), np.multiply(ENERGY_STAGES, energies.sum()))
        + 1,
    )


class _VectorBlock:
    """Vectors sorted by descending norm, with their rotated coordinates and residual norms for each stage."""

    def __init__(self, rows: pa.Table, rotation: list[np.ndarray]):
        vectors = _to_matrix(rows["vector"].combine_chunks(), len(rotation[0]))
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms)
        self.ids = rows["vec_id"].to_numpy()[order]
        self.exact = vectors[order]
        self.lengths = norms[order]
        self.parts = [self.exact @ basis for basis in rotation]
        energies = [np.square(projection).sum(axis=1) for projection in self.parts]
        self.rests = [
            np.sqrt(sum(energies[stage:])) for stage in range(1, len(energies))
        ]


def _scores(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute the exact inner product of each pair, falling back to Python integers where int64 could overflow."""
    scores = np.empty(len(rows), np.int64)
    batch_size = max(1, BLOCK_COMPONENTS // queries.exact.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", queries.exact[rows[batch]], candidates.exact[columns[batch]]
        )
    for pair in np.flatnonzero(
        queries.lengths[rows] * candidates.lengths[columns] > SCORE_LIMITS.max / 2
    ):
        score = queries.exact[rows[pair]].astype(object) @ candidates.exact[
            columns[pair]
        ].astype(object)
        scores[pair] = min(max(score, SCORE_LIMITS.min), SCORE_LIMITS.max)
    return scores


def _prune_pairs(
    queries: _VectorBlock,
    rows: np.ndarray,
    thresholds: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query-candidate pairs whose upper bound meets the query's score threshold at every stage."""
    thresholds = (
        thresholds
        - ROUNDING_TOLERANCE * queries.lengths[rows] * candidates.lengths[columns[0]]
    )
    partial = np.zeros((len(rows), len(columns)))
    for stage in range(len(ENERGY_STAGES)):
        partial += queries.parts[stage][rows] @ candidates.parts[stage][columns].T
        mask = (
            partial
            + np.outer(queries.rests[stage][rows], candidates.rests[stage][columns])
            >= thresholds[:, None]
        )
        is_active = mask.any(axis=1)
        rows = rows[is_active]
        thresholds = thresholds[is_active]
        partial = partial[is_active]
        mask = mask[is_active]
    row_idx, col_idx = np.nonzero(
        mask & (queries.ids[rows, None] != candidates.ids[columns])
    )
    return rows[row_idx], columns[col_idx]


def _top_k_candidates(
    queries: _VectorBlock, rows: np.ndarray, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Return the top k candidates of the selected queries as a 3 x n array of query index, candidate id and score."""
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    offset = 0
    while offset < len(candidates.ids):
        rows = rows[
            queries.lengths[rows]
            * candidates.lengths[offset]
            * (1 + ROUNDING_TOLERANCE)
            >= thresholds[rows]
        ]
        if not len(rows):
            break
        # Start with small batches, since there is no pruning threshold yet.
        columns = np.arange(
            offset,
            min(offset + min(offset + k + 1, CANDIDATES_PER_STEP), len(candidates.ids)),
        )
        offset += len(columns)
        row_idx, col_idx = _prune_pairs(
            queries, rows, thresholds[rows], candidates, columns
        )
        scored = np.stack(
            [
                row_idx,
                candidates.ids[col_idx],
                _scores(queries, row_idx, candidates, col_idx),
            ]
        )
        top_k = np.hstack([top_k, scored[:, scored[2] >= thresholds[row_idx]]])
        top_k = top_k[:, np.lexsort([top_k[1], ~top_k[2], top_k[0]])]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    return top_k


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, as ``query_id, rank, vec_id, score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Candidates with the query's own id are excluded. Ties are
    broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, vector or component are dropped, and rows are deduplicated. Different vectors with the same id
    are separate candidates, but share one ranking as queries. Shorter vectors are zero-padded, and scores are clamped
    to the int64 range. If either input is empty, the result is empty. Other columns are ignored.
    """
    sc = candidates.sparkSession.sparkContext
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    dimensions = max(max_size or 1 for _, max_size in shapes)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} components")
    query_blocks, candidate_blocks = (
        math.ceil(max(count, 1) * dimensions / block_components) for count, _ in shapes
    )
    candidate_blocks = max(
        candidate_blocks, math.ceil(sc.defaultParallelism / query_blocks)
    )
    rotation = sc.broadcast(_compute_svd_rotation(candidates, dimensions))

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        query_vecs = _VectorBlock(query_rows, rotation.value)
        cand_vecs = _VectorBlock(candidate_rows, rotation.value)
        batches = np.array_split(
            np.arange(len(query_rows)), len(query_rows) // QUERIES_PER_STEP + 1
        )
        rows, ids, scores = np.hstack(
            [_top_k_candidates(query_vecs, batch, cand_vecs, k) for batch in batches]
        )
        return pa.table(
            {"query_id": query_vecs.ids[rows], "vec_id": ids, "score": scores}
        )

    def bucket(num_blocks: int) -> Column:
        return F.pmod(F.hash("vec_id", "vector"), F.lit(num_blocks))

    def fan_out(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    query_df = (
        queries.distinct()
        .withColumn("down", bucket(query_blocks))
        .withColumn("across", fan_out(candidate_blocks))
    )
    cand_df = (
        candidates.distinct()
        .withColumn("across", bucket(candidate_blocks))
        .withColumn("down", fan_out(query_blocks))
    )
    tiles = query_df.groupBy("down", "across").cogroup(
        cand_df.groupBy("down", "across")
    )
    tile_results = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_per_key(tile_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
