"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

The bits are split into ``m`` segments that form a ring. If two fingerprints differ in at most ``t`` bits, there is a
starting segment from which every chain of ``n`` consecutive segments differs in at most ``n * t / m`` bits (Qin and
Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search"). These thresholds force three segments near
the start of the chain to be equal, so they can serve as a shuffle key. Among fingerprints that share a key, the
thresholds prune candidate pairs before the full Hamming distance is computed.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.llm.arrays import Batches, group_offsets, lengths_to_offsets
from playshelf.llm.documents import ROW_KEY_COLUMNS, identity, lower_words, packed
from playshelf.operators.graphs import connected_components
from playshelf.operators.joins import join_lookup
from playshelf.operators.ranking import first_per_key
from playshelf.sources.scratch import materialize

FINGERPRINT_MASK = 2**64 - 1
KEY_SEGMENTS = 3
MAX_DISTANCE = 8
# Buckets with more fingerprints than this are split recursively, using a ring over the bits in which they differ.
LARGE_BUCKET_THRESHOLD = 64
VOTE_BLOCK_SIZE = 1 << 15
# The lowest bit of each of the four 16-bit counters packed into a 64-bit word.
COUNTER_LANE_MASK = np.uint64(0x0001_0001_0001_0001)


@dataclass(frozen=True)
class ChainFilter:
    """A mask of the key bits that must match, plus a mask and distance threshold for each longer chain prefix."""

    key: int
    prefixes: list[tuple[int, int]]


def build_chain_filters(bit_mask: int, distance: int) -> list[ChainFilter]:
    """Build filters over ``bit_mask`` such that any two fingerprints within ``distance`` pass at least one."""
    count = distance + KEY_SEGMENTS
    bits = [1 << position for position in range(64) if bit_mask >> position & 1]
    segments = [
        sum(bits[len(bits) * i // count : len(bits) * (i + 1) // count])
        for i in range(count)
    ]
    thresholds = [length * distance // count for length in range(1, count + 1)]
    # A chain with threshold b has at most b unequal segments, which bounds the positions of the key segments.
    key_layouts = [
        layout
        for layout in itertools.combinations(range(count), KEY_SEGMENTS)
        if all(
            sum(position <= last for position in layout) > last - limit
            for last, limit in enumerate(thresholds)
        )
    ]
    filters = []
    for start in range(count):
        ring = segments[start:] + segments[:start]
        prefixes = list(zip(itertools.accumulate(ring), thresholds))[:-1]
        for layout in key_layouts:
            key = sum(ring[position] for position in layout)
            filters.append(
                ChainFilter(
                    key,
                    [(mask, threshold) for mask, threshold in prefixes if mask & ~key],
                )
            )
    return filters


def _find_close_pairs(
    fingerprints: np.ndarray, chain: ChainFilter, distance: int
) -> Iterator[np.ndarray]:
    """Yield 2 x N index arrays of the pairs of distinct fingerprints within ``distance`` that pass ``chain``."""
    order = np.argsort(fingerprints & np.uint64(chain.key), kind="stable")
    values = fingerprints[order]
    offsets = group_offsets(values & np.uint64(chain.key))
    sizes = np.diff(offsets)
    # This many distinct values differ in enough bits to fill every segment of a new ring, so recursion splits them.
    is_large = sizes > max(LARGE_BUCKET_THRESHOLD, 2 ** (distance + KEY_SEGMENTS))
    for start, end in zip(offsets[:-1][is_large], offsets[1:][is_large]):
        bucket = values[start:end]
        for inner_chain in build_chain_filters(
            int(np.bitwise_or.reduce(bucket ^ bucket[0])), distance
        ):
            yield from (
                order[start + pairs]
                for pairs in _find_close_pairs(bucket, inner_chain, distance)
            )

    ends = np.repeat(np.where(is_large, 0, offsets[1:]), sizes)
    indices = np.arange(len(values))
    gap = 1
    while len(indices := indices[indices + gap < ends[indices]]):
        left = indices
        differences = values[indices] ^ values[indices + gap]
        for mask, threshold in [*chain.prefixes, (FINGERPRINT_MASK, distance)]:
            within_threshold = (
                np.bitwise_count(differences & np.uint64(mask)) <= threshold
            )
            left = left[within_threshold]
            differences = differences[within_threshold]
        if len(left):
            yield order[np.stack([left, left + gap])]
        gap += 1


def _find_component_roots(
    num_nodes: int, edge_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the smallest node in each node's component using union-find. Edges are streamed, not stored."""
    parents = np.arange(num_nodes)

    def find(nodes: np.ndarray) -> np.ndarray:
        while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
            parents[nodes] = grandparents
        return grandparents

    for edges in edge_batches:
        while ((edges := find(edges))[0] != edges[1]).any():
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
    return find(np.arange(num_nodes))


def build_fingerprint_edges(distinct_df: DataFrame, distance: int) -> DataFrame:
    """Build enough edges to connect all distinct ``fingerprint`` values within Hamming distance ``distance``.

    Bucket size is bounded by the possible values of the non-key bits, and a bucket emits at most one edge per member.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE}")
    chains = build_chain_filters(FINGERPRINT_MASK, distance)

    def build_chain_edges(chain_ids: np.ndarray, values: np.ndarray) -> Batches:
        for start, end in itertools.pairwise(group_offsets(chain_ids)):
            nodes = values[start:end]
            roots = nodes[
                _find_component_roots(
                    len(nodes),
                    _find_close_pairs(
                        nodes.view(np.uint64), chains[chain_ids[start]], distance
                    ),
                )
            ]
            yield pa.record_batch(
                {"one": nodes[nodes != roots], "other": roots[nodes != roots]}
            )

    def build_partition_edges(batches: Batches) -> Batches:
        pending = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
            # Buffer the last bucket because it may continue in the next batch.
            complete, pending = np.hsplit(rows, group_offsets(rows[0], rows[1])[-2:-1])
            yield from build_chain_edges(complete[0], complete[2])
        yield from build_chain_edges(pending[0], pending[2])

    masks = np.array([chain.key for chain in chains], np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.col("fingerprint").bitwiseAND(mask) for mask in masks])
    probes = distinct_df.select(F.posexplode(keys).alias("chain", "key"), "fingerprint")
    buckets = probes.repartition("chain", "key").sortWithinPartitions("chain", "key")
    return buckets.mapInArrow(build_partition_edges, "one bigint, other bigint")


def _bitwise_majority(hashes: pa.Array) -> pa.Array:
    """For each list of 64-bit hashes, return the bits that are set in more than half of them."""
    lengths = hashes.value_lengths().to_numpy()
    nonempty = np.flatnonzero(lengths)
    offsets = lengths_to_offsets(lengths[nonempty])
    values = hashes.flatten().to_numpy().view(np.uint64)
    votes = np.zeros((len(hashes), 64), np.int64)
    for start in range(0, len(values), VOTE_BLOCK_SIZE):
        block = values[start : start + VOTE_BLOCK_SIZE]
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + len(block)),
        )
        starts = np.maximum(offsets[rows] - start, 0)
        for bit in range(16):
            votes[nonempty[rows], bit::16] += (
                np.add.reduceat(block >> bit & COUNTER_LANE_MASK, starts)
                .view("<u2")
                .reshape(-1, 4)
            )
    return pa.array(
        np.packbits(2 * votes > lengths[:, None], bitorder="little").view("<i8")
    )


def _fingerprint(words: Column, shingle_words: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            F.concat_ws(" ", *[F.get(words, start + i) for i in range(shingle_words)])
        ),
    )
    return F.arrow_udf(_bitwise_majority, "bigint")(
        F.when(F.size(words) > 0, hashes).otherwise(F.array())
    )


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the distinct fingerprints with their ``first`` row and component ``root``."""
    words_df = documents.select(
        "doc_id", *identity(), lower_words("text").alias("words")
    )
    hashed = materialize(
        words_df.withColumn(
            "fingerprint", _fingerprint(F.col("words"), shingle_words)
        ).drop("words")
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(F.struct(*ROW_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    roots = connected_components(build_fingerprint_edges(distinct, distance)).toDF(
        "fingerprint", "root"
    )
    return hashed, distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    A fingerprint bit is set if it is set in the XXH64 hashes of more than half of the full text's word shingles, after
    ASCII lowercasing. Text shorter than a shingle counts as one shingle. Two fingerprints are connected if their
    Hamming distance is at most ``distance``.

    Text that is null or has no words gets fingerprint 0, which is matched like any other. Duplicate rows are preserved.
    Rows with a null id are included, but ``component_id`` is null only if all ids in the component are. Empty input
    returns no rows. Other columns are ignored.
    """
    fingerprints, clusters = _cluster_fingerprints(documents, shingle_words, distance)
    component_ids = clusters.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    component_lookup = join_lookup(
        clusters.select("fingerprint", "root"), component_ids, "root"
    )
    return join_lookup(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep one unchanged row per :func:`simhash_groups` component, choosing the smallest ``doc_id`` (nulls last)."""
    _, clusters = _cluster_fingerprints(documents, shingle_words, distance)
    canonical_keys = (
        clusters.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    rows = first_per_key(
        packed(documents, *identity()), ROW_KEY_COLUMNS, ROW_KEY_COLUMNS
    )
    return rows.join(canonical_keys, ROW_KEY_COLUMNS, "left_semi").select("row.*")
