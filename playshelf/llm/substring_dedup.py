"""Remove word passages that a corpus already has earlier, by an FM-index for each shard.

Shards go by content, so that no document has to meet every shard. Documents are cut into overlapping passages at
their shared anchors (see :mod:`playshelf.llm.anchors`), and a passage goes to the shard of its anchor, where all its
possible repeats are too. Verbatim copies of a passage are combined on the way. Each shard indexes its passages, streams
them through the index for their matching statistics, and reports the intervals that reach the length of a window.
"""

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
    to_list_array,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
    split_words,
)
from playshelf.llm.documents import ROW_KEY_COLUMNS, doc_id_from_row_key, identity
from playshelf.llm.fm_index import END_SYMBOL, FMIndex
from playshelf.session import get_task_count
from playshelf.sources.scratch import materialize_and_release

PASSAGE_SCHEMA = f"{SPAN_ROW_SCHEMA}, key bigint, passage string"
# The windows of an anchor that occurs more often than this go to shards one by one.
HOT_KEY_THRESHOLD = 8192
SHARD_BYTES = 1 << 21
STEP_BYTES = 1 << 21


def _ngram_hashes(words: pa.Array, length: int) -> np.ndarray:
    """For each word, a hash of the lengths and both ends of the ``length`` words from it on."""
    data, offsets = flatten_bytes(words)
    octets = sliding_uint64(data)
    sizes = np.diff(offsets)
    heads = octets[offsets[:-1]]
    tails = octets[np.maximum(offsets[1:] - 8, offsets[:-1])]
    own = mix_hash64(
        mix_hash64(keep_leading_bytes(heads, sizes) + sizes.view(np.uint64))
        ^ keep_leading_bytes(tails, sizes)
    )
    grams = own.copy()
    for ahead in range(1, length):
        grams[:-ahead] = grams[:-ahead] * GOLDEN_RATIO + own[ahead:]
    return mix_hash64(grams)


class _AnchoredTexts:
    """The words of some documents, and their runs of windows with the ``keys`` of their anchors."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self.batch, self.window = batch, window
        self.words, self.offsets = split_words(batch["text"])
        lead = math.ceil(window / 3)
        hashes = _ngram_hashes(self.words, lead)
        self.runs = find_anchor_runs(hashes, self.offsets, window, lead)
        self.keys = hashes[self.runs.anchor].view(np.int64)
        self.first_runs = np.searchsorted(self.runs.row, np.arange(len(batch)))

    def _places(self, rows: np.ndarray) -> dict[str, pa.Array]:
        return {name: self.batch[name].take(rows) for name in ROW_KEY_COLUMNS}

    def anchor_rows(self) -> pa.RecordBatch:
        """The key of each run, and its number within its document."""
        numbers = np.arange(len(self.keys)) - self.first_runs[self.runs.row]
        return pa.record_batch(
            {"key": self.keys, **self._places(self.runs.row), "run": np.int32(numbers)}
        )

    def _listed(self, column: str) -> np.ndarray:
        numbers = self.batch[column]
        return numbers.flatten().to_numpy() + np.repeat(
            self.first_runs, numbers.value_lengths().to_numpy()
        )

    def _passages(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
    ) -> Batches:
        cuts = group_offsets(lengths_to_offsets(ends - starts)[:-1] // STEP_BYTES)
        for own in map(slice, cuts[:-1], cuts[1:]):
            sizes = ends[own] - starts[own]
            origins = self.offsets[rows[own]]
            passages = pc.binary_join(
                to_list_array(
                    lengths_to_offsets(sizes),
                    self.words.take(concat_ranges(starts[own], sizes)),
                ),
                " ",
            )
            span = {"start": starts[own] - origins, "end": ends[own] - origins}
            yield pa.record_batch(
                {
                    **self._places(rows[own]),
                    **span,
                    "key": keys[own],
                    "passage": passages,
                }
            )

    def passages(self) -> Batches:
        """The runs that the documents list as ``shared``, and the single windows of those they list as ``hot``."""
        runs = self.runs
        shared = self._listed("shared")
        hot = self._listed("hot")
        yield from self._passages(
            runs.row[shared], runs.start[shared], runs.end[shared], self.keys[shared]
        )
        if len(hot):
            windows = runs.end[hot] - runs.start[hot] - self.window + 1
            starts = concat_ranges(runs.start[hot], windows)
            keys = _ngram_hashes(self.words, self.window)[starts].view(np.int64)
            yield from self._passages(
                runs.row[hot][parent_indices(windows)],
                starts,
                starts + self.window,
                keys,
            )


def _deduplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The first of each set of equal passages, which stands for them all, and the spans of the later ones."""
    codes = passages["passage"].dictionary_encode().indices.to_numpy()
    places = [passages[name].to_numpy() for name in ("start", "variant", "doc")]
    order = np.lexsort([*places, codes])
    # A repeated row is no later than its twin, and shares its result.
    order = order[
        group_offsets(codes[order], *[column[order] for column in places])[:-1]
    ]
    firsts = group_offsets(codes[order])[:-1]
    later = np.delete(order, firsts)
    starts, ends = (passages[name].to_numpy()[later] for name in ("start", "end"))
    return passages.take(order[firsts]), build_span_batch(passages, later, starts, ends)


def _repeated_intervals(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """The spans of the windows that the shard has at an earlier place."""
    shard = shard.sort_by([(name, "ascending") for name in (*ROW_KEY_COLUMNS, "start")])
    words, offsets = split_words(shard["passage"])
    text = np.insert(
        words.dictionary_encode().indices.to_numpy() + 1, offsets[1:], END_SYMBOL
    )
    # The passages are in the index themselves, so a match has to occur twice.
    lengths, intervals = FMIndex(text).matching_statistics(text, limit=window, least=2)
    matched = np.flatnonzero(lengths == window)
    later = np.delete(matched, np.unique(intervals[matched], return_index=True)[1])
    rows = parent_indices(np.diff(offsets) + 1)[later]
    starts = shard["start"].to_numpy()[rows] + later - offsets[rows] - rows
    return build_span_batch(shard, rows, starts, starts + window)


def _search_shards(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Cut passages that come sorted by key into shards of whole keys, and search each."""
    waiting = []
    for batch in slice_batches(batches, "passage", SHARD_BYTES):
        yield batch.filter(batch["passage"].is_null()).drop_columns(["key", "passage"])
        rows, copies = _deduplicate_passages(
            pa.concat_batches([*waiting, batch.drop_null()])
        )
        yield copies
        # The last key may go on in the next batch.
        whole = (
            group_offsets(rows["key"].to_numpy())[-2]
            if rows["passage"].nbytes >= SHARD_BYTES
            else 0
        )
        if whole:
            yield _repeated_intervals(rows[:whole], window)
        waiting = [rows[whole:]]
    yield from (_repeated_intervals(rows, window) for rows in waiting if len(rows))


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = split_words(batch["text"])
    spans, stays, kept_offsets = apply_spans(batch["spans"], offsets)
    kept = pc.binary_join(to_list_array(kept_offsets, words.filter(stays)), " ")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(offsets),
            "spans": spans,
            "kept": kept,
        }
    )


def remove_repeated_words(
    documents: DataFrame, window: int = 20, hot_copies: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove from each ``text`` all words in a sequence of ``window`` words that also starts earlier in the corpus.

    Earlier is in a document with a smaller ``doc_id``, or further up in the same one, so the first occurrence stays.
    The result has each row's ``doc_id``, its ``n_words``, the maximal ``spans`` of words removed (``start`` and
    exclusive ``end``) and the words ``kept``, joined by single spaces.

    A null or empty text has no words, and a text shorter than a window stays. A null ``doc_id`` comes after all
    others. Different texts under one id go by a checksum, and repeated rows are one document that each of them reports.
    An empty table gives no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def find_anchors(batches: Batches) -> Batches:
        return (
            _AnchoredTexts(batch, window).anchor_rows()
            for batch in slice_batches(batches, "text")
        )

    def cut_passages(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", STEP_BYTES):
            for firsts, copies in map(
                _deduplicate_passages, _AnchoredTexts(batch, window).passages()
            ):
                yield firsts
                # Settled spans only pass through a shard, and their document tells through which.
                keyed = copies.append_column("key", copies["doc"])
                yield keyed.append_column("passage", pa.nulls(len(copies), pa.string()))

    # Both joins below read exactly these columns, which lets them share one shuffle of the texts.
    texts = documents.select(*identity(), "text")
    runs = find_duplicate_anchors(
        texts.mapInArrow(find_anchors, "key bigint, doc bigint, variant int, run int")
    )
    is_hot = F.col("copies") > hot_copies
    marks = runs.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(F.when(~is_hot, F.col("run"))).alias("shared"),
        F.collect_set(F.when(is_hot, F.col("run"))).alias("hot"),
    )
    passages = texts.join(materialize_and_release(marks), ROW_KEY_COLUMNS).mapInArrow(
        cut_passages, PASSAGE_SCHEMA
    )
    sharded = passages.repartition(
        get_task_count(documents.sparkSession), "key"
    ).sortWithinPartitions("key")
    spans = sharded.mapInArrow(
        lambda batches: _search_shards(batches, window), SPAN_ROW_SCHEMA
    )
    marked = with_spans(texts, spans).select(doc_id_from_row_key(), "text", "spans")
    result = f"doc_id bigint, n_words bigint, spans {SPANS_TYPE}, kept string"
    return marked.mapInArrow(
        lambda batches: map(_remove_spans, slice_batches(batches, "text", STEP_BYTES)),
        result,
    )
