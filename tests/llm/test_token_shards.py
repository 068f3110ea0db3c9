import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from playshelf.llm import reports, token_blocks, token_shards
from playshelf.llm.token_shards import (
    ShardReader,
    read_token_shards,
    write_token_shards,
)
from tests.llm.support import (
    generate_overlapping_texts,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import rows, settings

EDGE_CASE_TEXT = "It's ΟΔΟΣ  é ́x y z\x1cq\x85 <|endoftext|>a İ 12.5 😀"


def reference_encode(
    texts: list[tuple], tokenizer_file: Path, eos_id: int = 1
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    offset = 0
    encoded = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        encoded.append((doc_id, offset, np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return encoded


@pytest.mark.parametrize("percentile", [1, 50, 98, 100])
@pytest.mark.parametrize("size", [0, 1, 128, 1000])
def test_pack_unpack_round_trip(size, percentile):
    rng = np.random.default_rng(size)
    for ids in (
        rng.integers(2**32, size=size) >> rng.integers(32, size=size),
        np.full(size, 2**32 - 1),
    ):
        assert (
            token_blocks.unpack(*token_blocks.pack(ids, percentile))[:size].tolist()
            == ids.tolist()
        )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    ids = 5000 + np.arange(128) % 8
    ids[77] = 10**9
    packed, _ = token_blocks.pack(ids, 98)
    assert packed[:6].view(token_blocks.HEADER_DTYPE).tolist() == [(5000, 3, 1)]
    assert len(packed) == 6 + 3 * 16 + 5


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_shards_match_full_text_tokenization_in_order(
    spark, folder, tokenizers, monkeypatch, name, by_word
):
    monkeypatch.setattr(token_shards, "STEP_TOKENS", 300)
    monkeypatch.setattr(token_shards, "STEP_BYTES", 1000)
    monkeypatch.setattr(token_shards, "REMEMBERED_BYTES", 400)
    monkeypatch.setattr(token_shards, "REMEMBERED_CHUNKS", 1)
    texts = [
        (None, "no id"),
        *sorted(generate_overlapping_texts(1)),
        (2000, EDGE_CASE_TEXT),
        (2000, EDGE_CASE_TEXT),
        (2001, "very long " * 40_000),
    ]
    documents = with_conflicting_columns(table(spark, texts[::-1]))
    write_token_shards(
        documents, folder, tokenizers / name, 7, by_word=by_word, shard_tokens=500
    )
    assert sorted(
        rows(read_token_shards(folder)), key=lambda row: row[1]
    ) == reference_encode(texts, tokenizers / name, 7)


@pytest.mark.parametrize("task_bytes", ["3000", "1g"])
def test_preserves_file_order_regardless_of_input_splits(
    spark, folder, tokenizers, tmp_path, task_bytes
):
    texts = [*generate_overlapping_texts(2), (None, "no id")]
    source_dir = tmp_path / "sorted"
    source_dir.mkdir()
    source = pa.table(list(map(list, zip(*texts))), ["doc_id", "text"])
    for part_number, part in enumerate(
        [source[:2], source[2:40], source[:0], source[40:43], source[43:]], 99_998
    ):
        pq.write_table(
            part, source_dir / f"part-{part_number}.parquet", row_group_size=4
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        documents = with_conflicting_columns(
            spark.read.parquet(str(source_dir))
        ).coalesce(2)
        write_token_shards(
            documents,
            folder,
            tokenizers / "word_bpe_49k.json",
            1,
            order=None,
            shard_tokens=2000,
        )
    actual = sorted(rows(read_token_shards(folder)), key=lambda row: row[1])
    assert actual == reference_encode(texts, tokenizers / "word_bpe_49k.json")


def test_in_memory_rows_are_written_in_partition_order(spark, folder, tokenizers):
    texts = generate_overlapping_texts(3)
    write_token_shards(
        table(spark, texts), folder, tokenizers / "word_bpe_49k.json", 1, order=None
    )
    actual = sorted(rows(read_token_shards(folder)), key=lambda row: row[1])
    assert actual == reference_encode(texts, tokenizers / "word_bpe_49k.json")


def test_reads_range_via_block_index_and_ignores_orphan_files(
    spark, folder, tokenizers
):
    texts = [(1, " ".join(map(str, range(400))))]
    write_token_shards(table(spark, texts), folder, tokenizers / "word_bpe_49k.json", 1)
    expected = reference_encode(texts, tokenizers / "word_bpe_49k.json")
    (shard_file,) = Path(folder.path, "shards").iterdir()
    assert (
        ShardReader(pa.OSFile(str(shard_file))).ids(250, 700).tobytes()
        == expected[0][2][4 * 250 : 4 * 700]
    )

    # Simulate a partial file left behind by a failed task attempt.
    orphan_file = shard_file.with_name("lost.ids")
    orphan_file.write_bytes(shard_file.read_bytes()[:100])
    assert rows(read_token_shards(folder)) == expected
    with pytest.raises(ValueError, match="whole token shard"):
        ShardReader(pa.OSFile(str(orphan_file)))


def test_empty_input_writes_no_tokens(spark, folder, tokenizers):
    write_token_shards(table(spark, []), folder, tokenizers / "word_bpe_49k.json", 1)
    assert rows(read_token_shards(folder)) == []


def test_checksum_report_matches_reference(spark, corpus, tokenizers):
    expected = reference_encode(
        sorted(stored(corpus, "documents", "doc_id", "text")),
        tokenizers / "word_bpe_49k.json",
    )
    result = reports.token_id_checksums(spark, corpus)
    assert rows(result) == [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc_id, offset, ids in expected
    ]
