"""Exact Jaccard similarity between sets, given as distinct ``(set_id, element)`` rows.

Candidate pairs are generated from shared elements. Both searches skip the most frequent elements during
candidate generation, which avoids an all-pairs comparison without introducing false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.operators import running
from playshelf.operators.joins import join_lookup
from playshelf.operators.ranking import top_per_key
from playshelf.session import get_task_count
from playshelf.sources.scratch import materialize

# Target number of sets per salt bucket, so that a frequent element is spread across tasks.
SLICE_SETS = 256
# The nearest-set search hashes sets into at least MIN_BLOCKS blocks, or more to keep each within BLOCK_ENTRIES entries.
MIN_BLOCKS = 64
BLOCK_ENTRIES = 2_000_000
# Approximate number of set co-occurrences that a task counts at a time.
MEETINGS_PER_STEP = 500_000
# Sets larger than this have their elements ranked in segments rather than in a single task.
LARGE_SET = 4096
# Prefix elements a pair must share. Requiring two lengthens the prefixes by one and prunes most false positives.
PREFIX_MATCHES = 2


def _slices(set_count: Column) -> Column:
    return F.ceil(set_count / SLICE_SETS).cast("int")


def _hash_salt(set_id: str) -> Column:
    return F.pmod(F.hash(set_id), "slices").alias("slice")


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")


def _jaccard() -> Column:
    return F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))


def _order_by_frequency(members: DataFrame) -> DataFrame:
    """Rank each set's elements by ascending frequency and add ``left``, the suffix length starting at each element.

    ``members`` must include each set's ``size``.
    """
    frequencies = members.groupBy("element").agg(F.count("*").alias("reach"))
    frequency_key = F.struct(
        running.log_bucket("reach").alias("band"),
        F.pmod(F.hash("element"), F.lit(64)).alias("lane"),
    )
    joined = join_lookup(
        members, frequencies.withColumn("rarity", frequency_key), "element", "inner"
    )
    segment = F.when(F.col("size") > LARGE_SET, F.col("rarity"))
    ranked = running.with_preceding_aggregates(
        joined, ["set_id"], ["rarity", "element"], segment, rarer=running.count()
    )
    return ranked.select(
        "set_id",
        "size",
        "element",
        "reach",
        (F.col("size") - F.zeroifnull("rarer")).alias("left"),
    )


def _build_inverted_index(members: DataFrame, min_size: int) -> DataFrame:
    """Build a posting list of set ``ids`` and ``sizes`` for each shared element, sorted by ascending set size.

    Sets smaller than ``min_size`` are excluded.
    """
    sizes = (
        members.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    with_sizes = join_lookup(members.dropna(subset="element"), sizes, "set_id", "inner")
    postings = with_sizes.groupBy("element").agg(
        F.sort_array(F.collect_list(F.struct("size", "set_id"))).alias("sets")
    )
    return postings.filter(F.size("sets") > 1).select(
        F.col("sets.set_id").alias("ids"), F.col("sets.size").alias("sizes")
    )


def _block_count(postings: DataFrame) -> int:
    """Choose a block count that gives each block roughly ``BLOCK_ENTRIES`` posting list entries or fewer."""
    choices = [
        max(MIN_BLOCKS, get_task_count(postings.sparkSession)) << shift
        for shift in range(10)
    ]
    length = F.size("ids")
    loads = postings.agg(
        *[
            F.sum(length * F.least(length / (2 * n_blocks), F.lit(1)))
            for n_blocks in choices
        ]
    ).first()
    return next(
        (
            n_blocks
            for n_blocks, load in zip(choices, loads)
            if (load or 0) <= BLOCK_ENTRIES
        ),
        choices[-1],
    )


def _partition_into_blocks(postings: DataFrame) -> DataFrame:
    """Replicate each posting list to every ``block`` that owns one of its sets.

    Each copy starts at the block's first set and flags the sets that the block owns. A pair is counted in the block
    of its smaller set, so the largest sets cause very little replication.
    """
    n_blocks = _block_count(postings)
    block_ids = F.transform(
        "ids", lambda set_id: F.pmod(F.xxhash64(set_id), F.lit(n_blocks))
    )
    replicas = postings.withColumn("homes", block_ids).withColumn(
        "block", F.explode(F.array_distinct("homes"))
    )
    replicas = replicas.withColumn(
        "first", F.array_position("homes", F.col("block"))
    ).filter(F.col("first") < F.size("ids"))
    ids, sizes, block_ids = (
        F.slice(name, "first", F.size(name)).alias(name)
        for name in ("ids", "sizes", "homes")
    )
    is_owned = F.transform(
        block_ids, lambda block_id: block_id == F.col("block")
    ).alias("is_own")
    return replicas.select("block", ids, sizes, is_owned).repartition(n_blocks, "block")


def _overlapping_pairs(postings: DataFrame, min_shared: int) -> DataFrame:
    """Return each unordered pair of sets sharing at least ``min_shared`` elements, with sizes and ``shared`` count.

    All co-occurrences of a pair are counted in one task, without being stored or shuffled. A qualifying pair is still
    generated if its smaller set skips its ``min_shared - 1`` longest posting lists, so those are only used for lookups.
    """
    chunk_size = MEETINGS_PER_STEP
    id_type = postings.schema["ids"].dataType.elementType.simpleString()
    columns = {
        "set_id": id_type,
        "other_id": id_type,
        "size": "bigint",
        "other_size": "bigint",
        "shared": "bigint",
    }

    def count_block_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        ids, sizes, is_owned = (
            pc.list_flatten(block[name]).to_numpy()
            for name in ("ids", "sizes", "is_own")
        )
        lengths = pc.list_value_length(block["ids"]).to_numpy()
        ids, first_idx, set_idx = np.unique(ids, return_index=True, return_inverse=True)
        sizes = sizes[first_idx]
        list_idx = np.repeat(np.arange(len(lengths)), lengths)
        posting_keys = np.sort(list_idx * len(ids) + set_idx)

        # Each entry owned by this block is a probe that pairs with the later sets in its posting list.
        # Sort the probes by set, then by descending pair count.
        probe_pos = np.flatnonzero(is_owned)
        pair_counts = np.cumsum(lengths)[list_idx[probe_pos]] - probe_pos - 1
        order = np.lexsort((-pair_counts, set_idx[probe_pos]))
        probe_pos, pair_counts, probes = (
            probe_pos[order],
            pair_counts[order],
            np.arange(len(probe_pos)),
        )
        first_probe = np.searchsorted(set_idx[probe_pos], set_idx[probe_pos])
        pair_counts[probes - first_probe < min_shared - 1] = 0
        offsets = np.cumsum(pair_counts) - pair_counts

        for chunk in np.split(
            probes, np.flatnonzero(np.diff(offsets[first_probe] // chunk_size)) + 1
        ):
            probe = np.repeat(chunk, pair_counts[chunk])
            candidates = set_idx[
                probe_pos[probe]
                + 1
                + np.arange(len(probe))
                + offsets[chunk[0]]
                - offsets[probe]
            ]
            pair_keys, shared = np.unique(
                first_probe[probe] * len(ids) + candidates, return_counts=True
            )
            probe, right = np.divmod(pair_keys, len(ids))
            for skipped in range(min_shared - 1):
                lookup_keys = list_idx[probe_pos[probe + skipped]] * len(ids) + right
                shared += (
                    posting_keys.take(
                        np.searchsorted(posting_keys, lookup_keys), mode="clip"
                    )
                    == lookup_keys
                )
            left, right, shared = (
                values[shared >= min_shared]
                for values in (set_idx[probe_pos[probe]], right, shared)
            )
            yield pa.record_batch(
                [ids[left], ids[right], sizes[left], sizes[right], shared],
                names=list(columns),
            )

    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return (
        _partition_into_blocks(postings)
        .groupBy("block")
        .applyInArrow(count_block_overlaps, schema)
    )


def nearest_sets(members: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Find each set's ``count`` nearest neighbours among the sets sharing at least ``min_shared`` elements with it.

    Returns ``set_id, place, other_id, shared, similarity``; ties are broken by the lowest ``other_id``. The search
    shuffles each posting list at most once per block, followed by each task's top ``count`` pairs per set.
    """
    # Repartition explicitly: posting lists are heavily replicated, so their size understates the parallelism needed.
    postings = materialize(
        _build_inverted_index(members, min_shared).repartition(
            get_task_count(members.sparkSession)
        )
    )
    symmetric_ids = F.stack(F.lit(2), "set_id", "other_id", "other_id", "set_id").alias(
        "set_id", "other_id"
    )
    scored = _overlapping_pairs(postings, min_shared).select(
        symmetric_ids, "shared", _jaccard().alias("similarity")
    )
    nearest = top_per_key(scored, ["set_id"], [F.desc("similarity"), "other_id"], count)
    return nearest.select("set_id", "place", "other_id", "shared", "similarity")


def _ceil_fraction(fraction: Fraction, of: Column) -> Column:
    """Compute ``ceil(fraction * of)`` using only integer arithmetic."""
    return F.call_function(
        "div",
        of * fraction.numerator + (fraction.denominator - 1),
        F.lit(fraction.denominator),
    )


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's ``size`` and ``original``, the lowest set id with the same 128-bit fingerprint.

    Sets smaller than ``min_size`` are excluded.
    """
    fingerprint = {
        f"half_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in (1, 2)
    }
    sets = members.groupBy("set_id").agg(
        F.count("*").alias("size"), *[v.alias(k) for k, v in fingerprint.items()]
    )
    sets = sets.filter(F.col("size") >= min_size)
    dedup_keys = ["size", *fingerprint]
    canonical = sets.groupBy(*dedup_keys).agg(
        F.min("set_id").alias("original"), _slices(F.count("*")).alias("slices")
    )
    return join_lookup(sets, canonical, dedup_keys, "inner").select(
        "set_id", "size", "original", "slices"
    )


def _prefixes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix of least frequent elements, with the suffix length (``left``) at each element."""
    return (
        _order_by_frequency(members)
        .drop("reach")
        .filter(
            F.col("left") + PREFIX_MATCHES > _ceil_fraction(threshold, F.col("size"))
        )
    )


def _candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs, larger set first, that pass the size, prefix and positional filters for ``threshold``."""
    size = F.col("size")
    other_size = F.col("other_size")
    overlap_ratio = threshold / (1 + threshold)
    # The smaller set of a pair must share a larger fraction of its elements, so it needs a shorter prefix.
    index = prefixes.filter(
        F.col("left") + PREFIX_MATCHES > _ceil_fraction(overlap_ratio, size * 2)
    )
    salt_counts = index.groupBy("element").agg(_slices(F.count("*")).alias("slices"))
    others = join_lookup(
        index.toDF("other_id", "other_size", "element", "other_left"),
        salt_counts,
        "element",
        "inner",
    )
    probes = join_lookup(prefixes, salt_counts, "element", "inner").select(
        *prefixes.columns, _explode_salts()
    )

    min_overlap = _ceil_fraction(overlap_ratio, size + other_size)
    matches = probes.join(
        others.select("*", _hash_salt("other_id")), ["element", "slice"]
    ).filter(
        (
            (size > other_size)
            | ((size == other_size) & (F.col("set_id") < F.col("other_id")))
        )
        & (other_size >= min_overlap)
        & (F.least("left", "other_left") + PREFIX_MATCHES > min_overlap)
    )
    pairs = matches.groupBy("set_id", "other_id", "size", "other_size").count()
    return pairs.filter(
        F.col("count") >= F.least(min_overlap, F.lit(PREFIX_MATCHES))
    ).drop("count")


def similar_sets(members: DataFrame, threshold: Fraction, min_size: int) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` elements each and a similarity of at least ``threshold``.

    Returns ``set_id, other_id, shared, similarity``, with the lower id first. Uses prefix filtering: two sets
    that share ``k`` elements still match if each skips its ``k - 1`` most frequent. Identical sets are
    deduplicated before the search and expanded into pairs only in the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sets = materialize(_group_identical_sets(members, min_size))
    canonical = sets.filter("set_id = original").select("set_id", "size")
    prefixes = materialize(
        _prefixes(join_lookup(members, canonical, "set_id", "inner"), threshold)
    )

    smaller_set_elements = _candidate_pairs(prefixes, threshold).join(
        members.toDF("other_id", "element"), "other_id"
    )
    verified = (
        smaller_set_elements.join(members, ["set_id", "element"], "left_semi")
        .groupBy("set_id", "other_id", "size", "other_size")
        .agg(F.count("*").alias("shared"))
        .filter(
            F.col("shared")
            >= _ceil_fraction(
                threshold / (1 + threshold), F.col("size") + F.col("other_size")
            )
        )
        .select("set_id", "other_id", "shared", _jaccard().alias("similarity"))
    )
    matches = verified.union(canonical.select("set_id", "set_id", "size", F.lit(1.0)))
    return _expand_to_duplicate_sets(
        matches.toDF("original", "other_original", "shared", "similarity"), sets
    )


def _expand_to_duplicate_sets(matches: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand matches between canonical sets to include all of their duplicates."""
    duplicates = sets.select(
        F.col("original").alias("other_original"),
        F.col("set_id").alias("other_id"),
        "slices",
    )
    with_salt_counts = join_lookup(
        matches,
        duplicates.filter("other_id = other_original").drop("other_id"),
        "other_original",
    )
    pairs = (
        with_salt_counts.join(sets.select("original", "set_id"), "original")
        .select("*", _explode_salts())
        .join(
            duplicates.select("other_original", "other_id", _hash_salt("other_id")),
            ["other_original", "slice"],
        )
        .filter("original != other_original OR set_id < other_id")
    )
    ids = F.least("set_id", "other_id").alias("set_id"), F.greatest(
        "set_id", "other_id"
    ).alias("other_id")
    return pairs.select(*ids, "shared", "similarity")
