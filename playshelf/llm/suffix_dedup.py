"""Remove long byte strings that occur more than once in a corpus, using a distributed sparse suffix array.

The array holds the suffixes at shared anchors (see :mod:`playshelf.llm.anchors`), each with the preceding bytes that
its windows cover. Suffixes are range-partitioned by their leading bytes using sampled splitters, and each bucket is
sorted with multikey quicksort. Two windows are equal if both their suffixes and their preceding bytes match for long
enough. Equal suffixes may span any number of buckets, so windows at bucket boundaries are compared across buckets.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.llm.anchors import (
    GOLDEN_RATIO,
    SPAN_ROW_SCHEMA,
    SPANS_TYPE,
    find_anchor_runs,
    apply_spans,
    mix_hash64,
    find_duplicate_anchors,
    build_span_batch,
    with_spans,
)
from playshelf.llm.arrays import (
    Batches,
    keep_leading_bytes,
    flatten_bytes,
    group_offsets,
    sliding_uint64,
    slice_batches,
)
from playshelf.llm.documents import ROW_KEY_COLUMNS, doc_id_from_row_key, identity
from playshelf.llm.multikey import sort_strings_with_lcp
from playshelf.session import get_task_count
from playshelf.sources.scratch import materialize_and_release

# Approximate upper limit on suffix bytes per bucket, used to choose the number of buckets.
BUCKET_BYTES = 1 << 25


def _anchor_rows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return each run's ``key`` (a hash of its suffix's leading bytes), anchor offset and extent on either side."""
    data, offsets = flatten_bytes(batch["bytes"])
    chunks = sliding_uint64(data)
    anchor_len = math.ceil(window / 3)
    runs = find_anchor_runs(
        keep_leading_bytes(chunks[:-1], anchor_len) * GOLDEN_RATIO,
        offsets,
        window,
        anchor_len,
    )
    key = np.zeros(len(runs.row), np.uint64)
    for depth in range(0, anchor_len, 8):
        key = mix_hash64(
            key ^ keep_leading_bytes(chunks[runs.anchor + depth], anchor_len - depth)
        )
    return pa.record_batch(
        {
            "key": key.view(np.int64),
            **{name: batch[name].take(runs.row) for name in ROW_KEY_COLUMNS},
            "at": np.int32(runs.anchor - offsets[runs.row]),
            "back": np.int32(runs.anchor - runs.start),
            "ahead": np.int32(runs.end - runs.anchor),
        }
    )


class _SuffixBucket:
    """A suffix array partition. A window is identified by its suffix row and ``lookback`` (bytes before the anchor)."""

    def __init__(self, rows: pa.RecordBatch, window: int):
        order, self.common = sort_strings_with_lcp(rows["suffix"])
        self.rows, self.window = rows.take(order), window
        self.at = self.rows["at"].to_numpy().astype(np.int64)
        self.least_back = window - pc.binary_length(self.rows["suffix"]).to_numpy()
        self.most_back = pc.binary_length(self.rows["before"]).to_numpy()
        before_order, self.common_before = sort_strings_with_lcp(
            pc.binary_reverse(self.rows["before"])
        )
        self.place_before = np.argsort(before_order)

    def _classes(self, lookback: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group equal windows at ``lookback``. Return their rows, the group offsets and a mask of boundary groups."""
        rows = np.flatnonzero(
            (self.least_back <= lookback) & (lookback <= self.most_back)
        )
        suffix_groups = np.cumsum(self.common < self.window - lookback)
        before_groups = np.cumsum(self.common_before < lookback)[
            self.place_before[rows]
        ]
        group_ids = suffix_groups[rows] * (len(self.at) + 1) + before_groups
        order = np.argsort(group_ids, kind="stable")
        rows = rows[order]
        offsets = group_offsets(group_ids[order])
        # Only a prefix of the first or last suffix can also be a prefix of a suffix in another bucket.
        suffix_group_ids = suffix_groups[rows[offsets[:-1]]]
        return (
            rows,
            offsets,
            (suffix_group_ids == suffix_groups[0])
            | (suffix_group_ids == suffix_groups[-1]),
        )

    def _boundary_rows(self, rows: np.ndarray, lookback: int) -> pa.RecordBatch:
        """Return window spans with a content digest for matching across buckets."""
        selected = self.rows.take(rows)
        starts = self.at[rows] - lookback
        digests = [
            hashlib.blake2b(
                before[len(before) - lookback :] + suffix[: self.window - lookback],
                digest_size=16,
            ).digest()
            for before, suffix in zip(
                selected["before"].to_pylist(), selected["suffix"].to_pylist()
            )
        ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        row_keys = {name: selected[name] for name in ROW_KEY_COLUMNS}
        return pa.record_batch(
            {
                **row_keys,
                "start": starts,
                "end": starts + self.window,
                "high": high,
                "low": low,
            }
        )

    def findings(self) -> Iterator[pa.RecordBatch]:
        """Yield the distinct windows at the bucket's boundaries, followed by the spans duplicated within it."""
        # Every window of a suffix contains its first byte, so its duplicate windows merge into a single span.
        min_back = np.full(len(self.at), self.window)
        max_back = np.full(len(self.at), -1)
        for lookback in range(self.least_back.min(), self.most_back.max() + 1):
            rows, offsets, is_boundary = self._classes(lookback)
            duplicates = rows[np.repeat(np.diff(offsets) > 1, np.diff(offsets))]
            min_back[duplicates], max_back[duplicates] = (
                np.minimum(min_back[duplicates], lookback),
                lookback,
            )
            if is_boundary.any():
                yield self._boundary_rows(rows[offsets[:-1][is_boundary]], lookback)
        rows = np.flatnonzero(max_back >= 0)
        spans = build_span_batch(
            self.rows,
            rows,
            (self.at - max_back)[rows],
            (self.at - min_back + self.window)[rows],
        )
        null_digest = pa.nulls(len(spans), pa.int64())
        yield spans.append_column("high", null_digest).append_column("low", null_digest)


def _resolve_bucket_boundaries(findings: DataFrame) -> DataFrame:
    """Keep the spans duplicated within a bucket and the boundary windows that occur in more than one bucket."""
    resolved = F.col("high").isNull()
    span = F.struct(*ROW_KEY_COLUMNS, "start", "end")
    # A group has at most one row per bucket. Already resolved spans pass through in their own groups.
    groups = findings.groupBy("high", "low", F.when(resolved, F.xxhash64(span))).agg(
        F.collect_list(span).alias("spans")
    )
    return groups.filter(resolved | (F.size("spans") > 1)).select(F.inline("spans"))


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["bytes"])
    spans, keep_mask, kept_offsets = apply_spans(batch["spans"], offsets)
    buffers = [
        None,
        pa.py_buffer(kept_offsets.astype(np.int32)),
        pa.py_buffer(data[keep_mask]),
    ]
    kept_bytes = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": spans,
            "kept": kept_bytes,
        }
    )


def remove_repeated_bytes(
    documents: DataFrame, window: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` UTF-8 bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first, even if they overlap or are in the same document. The result has
    each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive ``end``) and the
    remaining bytes in ``kept``. A span may split a multi-byte character.

    Null text is treated as empty, and text shorter than a window is kept. A null or duplicate ``doc_id`` gets no
    special handling, so duplicate rows count as copies of each other. Empty input returns no rows. Other columns are
    ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")

    def find_anchors(batches: Batches) -> Batches:
        return (
            _anchor_rows(batch, window) for batch in slice_batches(batches, "bytes")
        )

    def search_bucket(batches: Batches) -> Batches:
        if batches := list(batches):
            yield from _SuffixBucket(pa.concat_batches(batches), window).findings()

    # Both joins below read exactly these columns, so Spark can reuse a single shuffle of the texts.
    texts = documents.select(
        *identity(), F.coalesce("text", F.lit("")).cast("binary").alias("bytes")
    )
    runs = texts.mapInArrow(
        find_anchors, "key bigint, doc bigint, variant int, at int, back int, ahead int"
    )
    # Duplicate rows produce identical runs. Deduplicate the runs to avoid a quadratic fan-out in the join.
    shared_runs = materialize_and_release(
        find_duplicate_anchors(runs)
        .groupBy(*ROW_KEY_COLUMNS, "at", "back", "ahead")
        .count()
    )
    suffixes = texts.join(shared_runs, ROW_KEY_COLUMNS).select(
        F.substring("bytes", F.col("at") + 1, F.col("ahead")).alias("suffix"),
        F.substring("bytes", F.col("at") - F.col("back") + 1, F.col("back")).alias(
            "before"
        ),
        *ROW_KEY_COLUMNS,
        "at",
        # Suffixes of duplicate rows are otherwise identical, so salt them with the partition id to limit skew.
        F.spark_partition_id().alias("task"),
    )
    total_bytes = (
        shared_runs.agg(
            F.sum((F.col("back") + F.col("ahead")) * F.col("count"))
        ).first()[0]
        or 0
    )
    num_buckets = max(
        get_task_count(documents.sparkSession), math.ceil(total_bytes / bucket_bytes)
    )
    partitioned = suffixes.repartitionByRange(
        num_buckets, "suffix", *ROW_KEY_COLUMNS, "at", "task"
    )
    findings = partitioned.mapInArrow(
        search_bucket, f"{SPAN_ROW_SCHEMA}, high bigint, low bigint"
    )
    annotated = with_spans(texts, _resolve_bucket_boundaries(findings)).select(
        doc_id_from_row_key(), "bytes", "spans"
    )
    schema = f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    return annotated.mapInArrow(
        lambda batches: map(_remove_spans, slice_batches(batches, "bytes", 1 << 22)),
        schema,
    )
