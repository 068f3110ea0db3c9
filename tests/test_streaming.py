"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import os
from unittest import mock

import pytest
from pyspark.sql import functions as F

from playshelf.jobs import all_jobs
from playshelf.sources.batches import BatchFolder, KeyedTable
from playshelf.sources.dataset import Dataset
from playshelf.streaming import documents, followup, playtime, snapshots
from tests.support import (
    copy_data_as_of,
    assert_matches,
    at,
    crash_on_publish,
    run_reference_sql,
    rows,
    copy_shuffled_parts,
)


# Each crash is injected at the last write of the second batch.
@pytest.mark.parametrize(
    ("name", "crash_at"),
    [
        ("stream_current_documents", 2),
        ("stream_account_playtime", 4),
        ("stream_daily_genre_players", 6),
    ],
)
def test_file_stream_resumes_after_crash_and_ingests_new_files(
    spark, awkward_data, tmp_path, folder, name, crash_at
):
    job = all_jobs()[name]
    input_dir = tmp_path / "data"
    with crash_on_publish(crash_at):
        job(
            spark,
            copy_shuffled_parts(awkward_data, input_dir, [0, 1, 2], of=4),
            folder.path,
            batch_bytes=1,
        )
    result_df = job(
        spark,
        copy_shuffled_parts(awkward_data, input_dir, [3], of=4),
        folder.path,
        batch_bytes=1,
    )
    assert_matches(result_df, run_reference_sql(name, awkward_data))


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_data, tmp_path, folder
):
    data_dir = copy_shuffled_parts(awkward_data, tmp_path / "data", [0, 1], of=2)
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table: KeyedTable, batch: str, updates_df) -> None:
        original_upsert(table, batch, updates_df)
        raise OSError("simulated crash")

    with mock.patch.object(KeyedTable, "upsert", upsert_and_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        playtime.stream_daily_genre_players(spark, data_dir, folder.path, batch_bytes=1)
    result_df = playtime.stream_daily_genre_players(
        spark, data_dir, folder.path, batch_bytes=1
    )
    assert_matches(
        result_df, run_reference_sql("stream_daily_genre_players", awkward_data)
    )


# Each crash is injected at the last write of the second batch.
@pytest.mark.parametrize(
    ("name", "crash_at"), [("stream_price_drops", 6), ("stream_details_followup", 6)]
)
def test_result_is_unaffected_by_late_rows_ties_and_crash(
    spark, awkward_data, tmp_path, folder, name, crash_at
):
    job = all_jobs()[name]
    input_dir = tmp_path / "data"
    with crash_on_publish(crash_at):
        job(
            spark,
            copy_shuffled_parts(
                awkward_data, input_dir, [0, 1], of=3, fixed="rate_quotes"
            ),
            folder.path,
            batch_bytes=1,
        )
    result_df = job(
        spark,
        copy_shuffled_parts(awkward_data, input_dir, [2], of=3, fixed="rate_quotes"),
        folder.path,
        batch_bytes=1,
    )
    assert_matches(result_df, run_reference_sql(name, awkward_data))


@pytest.mark.parametrize(
    ("name", "first_run"),
    [
        ("stream_price_drops", "2025-05-02"),
        ("stream_details_followup", "2025-06-26 13:00"),
    ],
)
def test_incremental_run_processes_new_rows(
    spark, awkward_data, tmp_path, folder, name, first_run
):
    job = all_jobs()[name]
    job(
        spark,
        copy_data_as_of(awkward_data, tmp_path / "earlier", first_run),
        folder.path,
    )
    assert_matches(
        job(spark, awkward_data, folder.path), run_reference_sql(name, awkward_data)
    )


def test_snapshot_stream_deduplicates_keys_with_late_files(
    spark, awkward_data, tmp_path, folder
):
    job = snapshots.stream_ingest_playtime
    input_dir = tmp_path / "data"
    with crash_on_publish(7):
        job(
            spark,
            copy_shuffled_parts(awkward_data, input_dir, [0, 1], of=3),
            folder.path,
            batch_bytes=1,
        )
    copy_shuffled_parts(awkward_data, input_dir, [2], of=3)
    os.utime(input_dir / "snapshot_files.parquet" / "part-2.parquet", (1, 1))
    actual_rows = rows(job(spark, str(input_dir), folder.path, batch_bytes=1))

    records_df = spark.createDataFrame(
        run_reference_sql("snapshot_records", awkward_data)
    )
    minutes = F.get_json_object("record", "$.playtime_forever")
    input_rows = rows(
        records_df.select(
            "account_id", "appid", "rtime_last_played", "file_name", minutes
        )
    )
    keyed_rows = [row for row in input_rows if None not in row[:3]]
    assert [row[:3] for row in actual_rows] == sorted({row[:3] for row in keyed_rows})
    assert set(actual_rows) <= set(keyed_rows)
    assert snapshots.unkeyed_records_folder(
        folder / "streams" / "snapshots"
    ).read().count() == len(input_rows) - len(keyed_rows)


def test_document_stream_handles_out_of_order_writes(spark, awkward_data, folder):
    writes_df = Dataset(spark, awkward_data).detail_files
    source = BatchFolder(folder / "inbox", writes_df.schema)
    is_old = writes_df.modified_at < at("2025-06-20")
    for batch, batch_df in {
        "new": writes_df.filter(~is_old),
        "old": writes_df.filter(is_old),
    }.items():
        source.append(batch, batch_df)
        documents.consume_document_writes(source.stream(), folder)
    assert_matches(
        documents.pages_table(folder).read(),
        run_reference_sql("stream_current_documents", awkward_data),
    )


@pytest.mark.parametrize("ahead", ["library", "detail"])
def test_followup_handles_either_reply_stream_arriving_first(
    spark, awkward_data, folder, ahead
):
    dataset = Dataset(spark, awkward_data)
    is_old = F.col("fetched_at") < at("2025-06-26 13:00")
    reply_dfs = {"library": dataset.library_replies, "detail": dataset.detail_replies}
    sources = {
        name: BatchFolder(folder / name, df.schema) for name, df in reply_dfs.items()
    }
    for name in sorted(reply_dfs, key=lambda name: name != ahead):
        for batch, predicate in {"old": is_old, "new": ~is_old}.items():
            sources[name].append(batch, reply_dfs[name].filter(predicate))
            followup.consume_replies(
                sources["library"].stream(), sources["detail"].stream(), folder
            )
    assert_matches(
        followup.followup_table(folder).read(),
        run_reference_sql("stream_details_followup", awkward_data),
    )
