"""Tokenize documents into compact binary shards that support random access during training.

The output folder holds the shards in ``shards`` and a Parquet ``manifest`` listing them. Shard layout (little-endian):

    blocks       the concatenated token ids of all documents, packed by :mod:`playshelf.llm.token_blocks`
    block index  the byte offset of each block, plus the end offset of the last (8 bytes each)
    documents    per document: its id (8 bytes), a null flag for that id (1 byte) and its token count (8 bytes)
    footer       the block count and document count (8 bytes each), and ``MAGIC``
"""

import itertools
import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playshelf.functions.scalars import ColumnOrName
from playshelf.llm import files, token_blocks
from playshelf.llm.arrays import (
    Batches,
    group_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_releasing_memory,
    slice_batches,
    split_words,
)
from playshelf.llm.token_blocks import BLOCK_SIZE
from playshelf.operators import running
from playshelf.session import get_task_count
from playshelf.sources.folders import Folder
from playshelf.sources.scratch import materialize

MAGIC = b"PFORIDS1"
FOOTER_FORMAT = "<qq8s"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("anonymous", "?"), ("n_tokens", "<i8")])
SHARD_MANIFEST_SCHEMA = (
    "split string, task int, part int, file string, n_documents bigint, n_tokens bigint"
)

TOKENS_PER_SHARD = 1 << 28
# Batch sizes that bound task memory: token ids held at once, and bytes of text split into words at once.
STEP_TOKENS = 1 << 18
STEP_BYTES = 1 << 23
WORDS_PER_CALL = 4096
WORDS_PER_TEXT = 64
# Whitespace is a safe delimiter because it never occurs inside a word.
WORD_END = "\n"
REMEMBERED_BYTES = 1 << 26
REMEMBERED_CHUNKS = 128
TOKEN_CACHE_SCHEMA = pa.schema({"unit": pa.string(), "ids": pa.list_(pa.uint32())})

# A batch's entries for the shard's document table, and its concatenated token ids.
EncodedBatch = tuple[np.ndarray, np.ndarray]


class _CachingEncoder:
    """A tokenizer that caches the token ids of each distinct unit (word or whole text), up to a size limit."""

    def __init__(self, definition: str, by_word: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = by_word
        self.known = TOKEN_CACHE_SCHEMA.empty_table()
        if by_word:
            self.tokenizer.add_special_tokens([WORD_END])

    def _text_ids(self, texts: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [encoding.ids for encoding in encodings],
            TOKEN_CACHE_SCHEMA.field("ids").type,
        )

    def _word_ids(self, words: list[str]) -> pa.ListArray:
        """Tokenize words in groups delimited by ``WORD_END`` to amortize the tokenizer's per-text overhead."""
        starts = range(0, len(words), WORDS_PER_TEXT)
        texts = [
            WORD_END.join(words[start : start + WORDS_PER_TEXT]) + WORD_END
            for start in starts
        ]
        ids = self._text_ids(texts).flatten().to_numpy()
        ends = np.flatnonzero(ids == self.tokenizer.token_to_id(WORD_END))
        if len(ends) != len(words):
            raise ValueError("this tokenizer cannot be used word by word")
        return to_list_array(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _tokenize(self, units: pa.RecordBatch) -> pa.RecordBatch:
        encode = self._word_ids if self.by_word else self._text_ids
        return pa.record_batch(
            {"unit": units["unit"], "ids": encode(units["unit"].to_pylist())},
            TOKEN_CACHE_SCHEMA,
        )

    def _remember(self, new_entries: pa.Table) -> None:
        # No eviction: frequent words appear early, so dropping new entries once the cache is full costs little.
        if (
            len(new_entries)
            and self.known.nbytes + new_entries.nbytes <= REMEMBERED_BYTES
        ):
            cache = pa.concat_tables([self.known, new_entries])
            self.known = (
                cache.combine_chunks()
                if cache["unit"].num_chunks > REMEMBERED_CHUNKS
                else cache
            )

    def ids_of(self, distinct_units: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct unit, tokenizing only the cache misses."""
        positions = pc.index_in(self.known["unit"], distinct_units)
        indices = np.full(len(distinct_units), -1)
        hits = self.known.filter(positions.is_valid())
        indices[positions.drop_null().to_numpy()] = np.arange(len(hits))
        misses = pa.table({"unit": distinct_units.filter(indices < 0)})
        indices[indices < 0] = len(hits) + np.arange(len(misses))
        batches = map(
            self._tokenize, slice_batches(misses.to_batches(WORDS_PER_CALL), "unit")
        )
        new_entries = pa.Table.from_batches(
            batches, TOKEN_CACHE_SCHEMA
        ).combine_chunks()
        self._remember(new_entries)
        return (
            pa.concat_tables([hits, new_entries])["ids"].combine_chunks().take(indices)
        )


def _encode(
    batch: pa.RecordBatch, encoder: _CachingEncoder, end_id: int
) -> Iterator[EncodedBatch]:
    texts = batch["text"].fill_null("")
    units, unit_offsets = (
        split_words(texts) if encoder.by_word else (texts, np.arange(len(texts) + 1))
    )
    dict_encoded = units.dictionary_encode()
    ids = encoder.ids_of(dict_encoded.dictionary)
    codes = dict_encoded.indices.to_numpy()
    id_offsets = ids.offsets.to_numpy()
    values = ids.values.to_numpy()
    lengths = np.diff(id_offsets)[codes]
    offsets = lengths_to_offsets(lengths)[unit_offsets]

    entries = np.zeros(len(batch), DOCUMENT_DTYPE)
    entries["doc_id"], entries["anonymous"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_null(),
    )
    entries["n_tokens"] = np.diff(offsets) + 1
    for start, end in itertools.pairwise(group_offsets(offsets[:-1] // STEP_TOKENS)):
        unit_slice = slice(unit_offsets[start], unit_offsets[end])
        tokens = values[
            concat_ranges(id_offsets[codes[unit_slice]], lengths[unit_slice])
        ]
        yield entries[start:end], np.insert(
            tokens, offsets[start + 1 : end + 1] - offsets[start], end_id
        )


def _write_shard(
    out: pa.NativeFile,
    encoded: Iterable[EncodedBatch],
    shard_tokens: int,
    percentile: float,
) -> np.ndarray:
    """Write batches from ``encoded`` until the shard is full, and return its document table."""
    block_starts = []
    entries = []
    pending = np.zeros(0, np.uint32)
    token_count = 0

    def write_blocks(ids: np.ndarray) -> None:
        data, offsets = token_blocks.pack(ids, percentile)
        block_starts.append(offsets[:-1] + out.tell())
        out.write(data)

    for documents, ids in encoded:
        entries.append(documents)
        pending = np.concatenate([pending, ids])
        token_count = token_count + len(ids)
        full_blocks, pending = np.split(
            pending, [len(pending) - len(pending) % BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        if token_count >= shard_tokens:
            break
    write_blocks(pending)
    index = np.concatenate([*block_starts, [out.tell()]]).astype("<i8")
    doc_table = np.concatenate(entries)
    out.write(
        index.tobytes()
        + doc_table.tobytes()
        + struct.pack(FOOTER_FORMAT, len(index) - 1, len(doc_table), MAGIC)
    )
    return doc_table


class ShardReader:
    """A random-access reader for an open shard file. Only the requested blocks are read."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        footer_start = source.size() - struct.calcsize(FOOTER_FORMAT)
        n_blocks, n_documents, magic = struct.unpack(
            FOOTER_FORMAT, source.read_at(struct.calcsize(FOOTER_FORMAT), footer_start)
        )
        if magic != MAGIC:
            raise ValueError("not a whole token shard")
        metadata_size = 8 * (n_blocks + 1) + DOCUMENT_DTYPE.itemsize * n_documents
        metadata = source.read_at(metadata_size, footer_start - metadata_size)
        self.block_index = np.frombuffer(metadata, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            metadata, DOCUMENT_DTYPE, n_documents, self.block_index.nbytes
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids from position ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.block_index[
            start // BLOCK_SIZE : (end + BLOCK_SIZE - 1) // BLOCK_SIZE + 1
        ]
        data = np.frombuffer(
            self.source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return token_blocks.unpack(data, offsets - offsets[0])[start % BLOCK_SIZE :][
            : end - start
        ]


def _range_partition(documents: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort the rows by ``order``, assigning them all to a single ``split``."""
    rows = documents.select(
        F.struct(*order, F.xxhash64("text")).alias("place"), "doc_id", "text"
    )
    # Rows with the same sort key are interchangeable, so the input partition id can spread a hot key across ranges.
    rows = rows.withColumn("reader", F.spark_partition_id())
    partitioned = rows.repartitionByRange(
        get_task_count(documents.sparkSession), "place", "reader"
    )
    return partitioned.sortWithinPartitions("place").select(
        F.lit("").alias("split"), "doc_id", "text"
    )


def _with_file_split(documents: DataFrame) -> DataFrame:
    """Add a ``split`` key that identifies each row's input file split and sorts in storage order, without a shuffle."""
    # Spark numbers its output files, so sort by name length first to keep them in numeric order.
    file = F.input_file_name()
    length, start = (
        F.lpad(number.cast("string"), 19, "0")
        for number in (F.length(file), F.input_file_block_start())
    )
    return documents.select(
        F.concat(length, file, start).alias("split"), "doc_id", "text"
    )


def _slice_by_split(batches: Batches) -> Batches:
    """Yield batches of about ``STEP_BYTES`` of text that never cross a split boundary."""
    for batch in iter_releasing_memory(slice_batches(batches, "text", STEP_BYTES)):
        for start, end in itertools.pairwise(
            group_offsets(batch["split"].dictionary_encode().indices.to_numpy())
        ):
            yield batch[start:end]


def write_token_shards(
    documents: DataFrame,
    folder: Folder,
    tokenizer_file: str,
    end_id: int,
    *,
    order: Sequence[ColumnOrName] | None = ("doc_id",),
    by_word: bool = False,
    percentile: float = 98,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids to a new folder in ascending ``order``.

    If ``order`` is None, no text is shuffled: rows read directly from files keep their storage order, and other rows
    are ordered by partition.

    ``by_word`` requires a tokenizer that discards whitespace and uses no context across it. It produces the same ids
    several times faster, because each distinct word is tokenized once.

    Null or empty text produces only ``end_id``. A null ``doc_id`` is preserved, and nulls sort first. Ties in
    ``order`` are broken by a hash of the text, and duplicate rows are kept. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = documents.sparkSession
    shards_uri = (folder / "shards").create().uri
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def write_partition(batches: Batches) -> Batches:
        # A worker reuses its copy of a broadcast across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(
                broadcast.value["definition"], by_word
            )
        partition_id = TaskContext.get().partitionId()
        encoder = broadcast.value["encoder"]
        for split, split_batches in itertools.groupby(
            _slice_by_split(batches), lambda batch: batch["split"][0].as_py()
        ):
            encoded = itertools.chain.from_iterable(
                _encode(batch, encoder, end_id) for batch in split_batches
            )
            for part, first_batch in enumerate(encoded):
                filename = files.unique_file_name(partition_id, ".ids")
                with files.create(shards_uri, filename) as out:
                    doc_table = _write_shard(
                        out,
                        itertools.chain([first_batch], encoded),
                        shard_tokens,
                        percentile,
                    )
                sort_key = {
                    "split": [split],
                    "task": np.int32([partition_id]),
                    "part": np.int32([part]),
                }
                counts = {
                    "n_documents": [len(doc_table)],
                    "n_tokens": [doc_table["n_tokens"].sum()],
                }
                yield pa.record_batch({**sort_key, "file": [filename], **counts})

    rows = (
        _with_file_split(documents)
        if order is None
        else _range_partition(documents, order)
    )
    shards = materialize(
        rows.withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(
            write_partition, SHARD_MANIFEST_SCHEMA
        )
    )
    manifest = running.with_preceding_aggregates(
        shards,
        [],
        ["split", "task", "part"],
        F.struct("split", "task"),
        start=running.total("n_tokens"),
    )
    manifest.fillna({"start": 0}).hint("rebalance").write.parquet(
        (folder / "manifest").path
    )


def read_token_shards(folder: Folder) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` token offset across all shards, and its token ``ids``.

    ``ids`` is binary, with four little-endian bytes per id.
    """
    shards_uri = (folder / "shards").uri

    def read_partition(batches: Batches) -> Batches:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in iter_releasing_memory(batches)
        ):
            with files.open_seekable(shards_uri, entry["file"]) as source:
                shard = ShardReader(source)
                offsets = lengths_to_offsets(shard.documents["n_tokens"])
                for start, end in itertools.pairwise(
                    group_offsets(offsets[:-1] // STEP_TOKENS)
                ):
                    documents, bounds = (
                        shard.documents[start:end],
                        offsets[start : end + 1],
                    )
                    ids_per_doc = np.split(
                        shard.ids(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0]
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                documents["doc_id"].copy(),
                                mask=documents["anonymous"].copy(),
                            ),
                            "start": entry["start"] + bounds[:-1],
                            "ids": [ids.tobytes() for ids in ids_per_doc],
                        }
                    )

    manifest = (folder / "manifest").read("file string, start bigint")
    return manifest.repartition(get_task_count(folder.spark)).mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )
