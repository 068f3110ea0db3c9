"""Shared helpers for the two passage deduplication operators: candidate detection and span removal.

A token window's anchor is its minimizer, the position with the smallest hash (Roberts et al., "Reducing storage
requirements for biological sequence comparison"). It depends only on the window's contents, so identical windows have
identical anchors, and a window whose anchor is unique in the corpus has no duplicate. Adjacent windows usually share
an anchor, so each run of them is encoded as a few integers, and text is shuffled only for runs with a duplicate anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.llm.arrays import (
    interval_mask,
    group_offsets,
    to_list_array,
    merge_intervals,
    lengths_to_offsets,
    parent_indices,
)
from playshelf.llm.documents import ROW_KEY_COLUMNS
from playshelf.operators.joins import join_lookup

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
BLOCK_WINDOWS = 1 << 15
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
SPAN_ROW_SCHEMA = "doc bigint, variant int, start bigint, end bigint"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. ``row`` identifies the text; other fields index the concatenated tokens."""

    row: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bit-mixing hash to 64-bit integers."""
    values = values * GOLDEN_RATIO
    return (values ^ values >> np.uint64(29)) * GOLDEN_RATIO


def _find_anchor_changes(
    hashes: np.ndarray, start: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions in a block where the anchor changes, and the new anchor positions."""
    block = hashes[start : start + BLOCK_WINDOWS + num_candidates - 1]
    minima = block & ~np.uint64(POSITION_MASK) | np.arange(len(block), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    changes = group_offsets(minima)[:-1]
    return start + changes, start + (minima[changes].view(np.int64) & POSITION_MASK)


def find_anchor_runs(
    hashes: np.ndarray, offsets: np.ndarray, window: int, lead: int
) -> AnchorRuns:
    """Group each text's windows into runs by anchor. An anchor starts at least ``lead`` tokens before its window ends.

    The texts are concatenated at ``offsets``. Each hash must depend on at most ``lead`` tokens, starting at its own.
    """
    blocks = [
        _find_anchor_changes(hashes, start, window - lead + 1)
        for start in range(0, len(hashes) + 1, BLOCK_WINDOWS)
    ]
    changes, anchors = map(np.concatenate, zip(*blocks))
    # A run can span blocks. It ends when the anchor changes or no further window fits in the text.
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([changes[group_offsets(anchors)[:-1]], offsets, limits])
    )
    boundaries = boundaries[group_offsets(boundaries)[:-1]]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[rows]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds] + window - 1
    return AnchorRuns(
        rows[in_bounds],
        starts,
        anchors[np.searchsorted(changes, starts, "right") - 1],
        ends,
    )


def find_duplicate_anchors(anchors: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with the occurrence count in ``copies``."""
    counts = anchors.groupBy("key").agg(F.count("*").alias("copies"))
    return join_lookup(anchors, counts.filter("copies > 1"), "key", "inner")


def _merge_spans_by_document(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    starts, ends = merge_intervals(
        (doc_indices << POSITION_BITS) + starts, (doc_indices << POSITION_BITS) + ends
    )
    return starts >> POSITION_BITS, starts & POSITION_MASK, ends & POSITION_MASK


def build_span_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build a ``SPAN_ROW_SCHEMA`` batch for the documents at ``rows``, merging overlapping and adjacent spans."""
    docs, variants = (batch[name].to_numpy()[rows] for name in ROW_KEY_COLUMNS)
    order = np.lexsort([variants, docs])
    groups = group_offsets(docs[order], variants[order])
    doc_indices, starts, ends = _merge_spans_by_document(
        parent_indices(np.diff(groups)), starts[order], ends[order]
    )
    first_rows = order[groups[doc_indices]]
    return pa.record_batch(
        {
            "doc": docs[first_rows],
            "variant": variants[first_rows],
            "start": starts,
            "end": ends,
        }
    )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` column with each text's possibly overlapping spans, or null if it has none."""
    spans_by_doc = spans.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return join_lookup(texts, spans_by_doc, ROW_KEY_COLUMNS)


def apply_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return the merged spans of each text at ``offsets``, a mask of tokens to keep, and the offsets after removal."""
    flat = spans.flatten()
    doc_indices = parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    doc_indices, starts, ends = _merge_spans_by_document(
        doc_indices, flat.field("start").to_numpy(), flat.field("end").to_numpy()
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    merged_spans = to_list_array(
        span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    keep_mask = ~interval_mask(
        offsets[-1], offsets[doc_indices] + starts, offsets[doc_indices] + ends
    )
    return (
        merged_spans,
        keep_mask,
        offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
