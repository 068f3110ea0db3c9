"""Tests for incremental landing and ingestion, including reruns and crash recovery. The truncated JSON is synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from playshelf.plans.activity.changes import library_changes
from playshelf.plans.loading.documents import bronze_documents, land_documents
from playshelf.plans.loading.ingest import (
    ingest_details,
    ingest_document_files,
    ingest_snapshot_files,
)
from playshelf.plans.loading.loads import daily_playtime_load, triggered_details_load
from playshelf.plans.loading.snapshots import get_games_to_fetch, land_snapshots
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse
from playshelf.sources.landing import list_loose_documents, list_loose_snapshots
from playshelf.streaming.snapshots import stream_ingest_playtime
from tests.support import (
    at,
    crash_on_publish,
    detail_reply,
    make_document_file_row,
    make_input_df,
    library_reply,
    write_file,
    make_playtime_row,
    record,
    rows,
    make_snapshot_row,
    write_tables,
)


@pytest.fixture
def lake(spark, folder) -> Lakehouse:
    return Lakehouse.at(spark, folder.path)


def test_snapshot_lookup_by_name_returns_latest_reply(spark, lake):
    later_records = [record(2, 5, note="é\n😀", nested={"a": [1]}), 7]
    replies = [
        library_reply(1, 10, "2025-06-26 03:04:05.9", later_records),
        library_reply(2, 11, "2025-06-26 03:04:05", [record(3)]),
    ]
    land_snapshots(lake, make_input_df(spark, "library_replies", replies))
    earlier_replies = [library_reply(9, 10, "2025-06-26 03:04:05.1", [record(1)])]
    land_snapshots(lake, make_input_df(spark, "library_replies", earlier_replies))

    [snapshot] = lake.snapshots.find(
        account_id=10, file_name="2025-06-26_03-04-05.json"
    ).collect()
    assert json.loads(snapshot.content) == later_records
    assert lake.snapshots.find(
        account_id=12, file_name="2025-06-26_03-04-05.json"
    ).isEmpty()
    assert rows(lake.snapshots.files().select("account_id", "reply_id")) == [
        (10, 1),
        (11, 2),
    ]


def test_unavailable_page_overwrites_document_but_malformed_reply_does_not(spark, lake):
    replies = [
        detail_reply(
            1, "5", "2025-06-26 01:00", {"success": True, "data": {"name": "Game"}}
        ),
        detail_reply(2, "5", "2025-06-26 02:00", {"success": False}),
        detail_reply(3, "5", "2025-06-26 03:00", '{"5": {"success": tr'),
    ]
    for reply in replies:
        land_documents(lake, make_input_df(spark, "detail_replies", [reply]))
    assert rows(lake.documents.files()) == [
        ("5.json", at("2025-06-26 02:00"), '{"success":false}', 2)
    ]


def test_landing_rerun_writes_only_newer_replies(spark, lake):
    replies = [
        detail_reply(n, str(n % 2), f"2025-06-26 0{n}:00", {"success": False})
        for n in range(5)
    ]
    for reply_count in (4, 4, 2, 5):
        land_documents(
            lake, make_input_df(spark, "detail_replies", replies[:reply_count])
        )
    reply_ids_by_run = [
        rows(lake.documents.files_of(run).select("reply_id"))
        for run in lake.documents.runs.batches()
    ]
    assert reply_ids_by_run == [[(2,), (3,)], [(4,)]]


def test_get_games_to_fetch_uses_only_latest_snapshot(spark, folder):
    assert get_games_to_fetch(list_loose_snapshots(folder.create())).isEmpty()
    write_file(folder, "1/b.json", [record(1)], "2025-06-01")
    write_file(
        folder, "1/a.json", {"x": record(2), "y": record("2"), "z": {}}, "2025-06-02"
    )
    write_file(folder, "1/c.json.tmp", [record(3)], "2025-06-03")
    write_file(folder, "2/a.json", [record(4)], "2025-06-01")
    write_file(folder, "2/b.json", '[{"appid": 5}', "2025-06-02")
    assert rows(get_games_to_fetch(list_loose_snapshots(folder))) == [
        (1, "a.json", "2"),
        (1, "a.json", "2"),
    ]


def test_jobs_fall_back_to_json_files_without_listing(spark, folder):
    write_file(
        folder,
        "playtime/7/2025-06-01_03-00-00.json",
        [record(1, 10, 100), record(2)],
        "2025-06-01",
    )
    write_file(
        folder,
        "playtime/7/2025-06-02_03-00-00.json",
        [record(1, 25, 200), record(2)],
        "2025-06-02",
    )
    write_file(
        folder,
        "details/1.json",
        {"success": True, "data": {"name": "Game"}},
        "2025-06-01",
    )
    assert rows(library_changes(spark, folder.path)) == [
        (7, "2025-06-02_03-00-00.json", 1, "played", 10, 25)
    ]
    assert rows(ingest_details(spark, folder.path).select("file_name", "name")) == [
        ("1.json", "Game")
    ]
    assert stream_ingest_playtime(spark, folder.path, batch_bytes=1).count() == 3


def test_snapshot_ingest_loads_each_file_and_key_exactly_once(spark, folder, lake):
    inbound = folder / "inbound"

    def run_ingest() -> list[tuple]:
        appended_df = ingest_snapshot_files(
            list_loose_snapshots(inbound, account_id=1), lake.playtime
        )
        return rows(appended_df.select("file_name", "appid", "playtime_forever"))

    with pytest.raises(FileNotFoundError):
        run_ingest()
    write_file(
        inbound,
        "a.json",
        [record(1, 10, 100, borrowed=True), record(1, 99, 100), record(None, 3)],
        "2025-06-02",
    )
    write_file(
        inbound,
        "cut.json",
        '[{"appid": 8, "rtime_last_played": 1}, {"app',
        "2025-06-02",
    )
    assert run_ingest() == [("a.json", "1", "10"), ("a.json", None, "3")]
    assert run_ingest() == []

    write_file(
        inbound, "late.json", [record(1, 20, 100), record(1, 30, 200)], "2025-06-01"
    )
    with crash_on_publish(1):
        run_ingest()
    assert run_ingest() == [("late.json", "1", "30")]
    stored_df = lake.playtime.read().select("playtime_forever", "extra_fields.borrowed")
    assert rows(stored_df) == [("10", "true"), ("3", None), ("30", None)]


def test_incremental_snapshot_ingest_matches_full_load(spark, folder, awkward_data):
    listing_df = spark.read.parquet(f"{awkward_data}/snapshot_files.parquet")
    full_table, incremental_table = (
        Lakehouse(folder / name).playtime for name in ("once", "parts")
    )
    ingest_snapshot_files(listing_df, full_table)
    for cutoff in ("2025-06-19 07:00", "2025-06-20 07:00", "2026-01-01"):
        ingest_snapshot_files(
            listing_df.filter(listing_df.modified_at < at(cutoff)), incremental_table
        )
    assert rows(incremental_table.read().drop("ingested_at")) == rows(
        full_table.read().drop("ingested_at")
    )


def test_document_ingest_detects_overwritten_file(spark, folder, lake):
    inbound = folder / "inbound"

    def run_ingest() -> list[tuple]:
        appended_df = ingest_document_files(list_loose_documents(inbound), lake.details)
        return rows(
            appended_df.select(
                "file_name", "success", "data.required_age", "data.mac_requirements"
            )
        )

    page = {
        "required_age": 18,
        "pc_requirements": [],
        "mac_requirements": [],
        "ratings": {"new_board": {"rating": "A"}},
    }
    write_file(inbound, "1.json", {"success": True, "data": page}, "2025-06-01")
    write_file(inbound, "2.json", {"success": False}, "2025-06-01")
    write_file(inbound, "3.json", '{"success": true, "data": {', "2025-06-01")
    assert run_ingest() == [
        ("1.json", "true", "18", "[]"),
        ("2.json", "false", None, None),
    ]
    assert run_ingest() == []

    write_file(inbound, "1.json", {"success": True, "data": page}, "2025-06-02")
    assert run_ingest() == [("1.json", "true", "18", "[]")]
    versions = lake.details.read().filter("file_name = '1.json'").collect()
    assert [json.loads(row.document)["data"] for row in versions] == [page, page]
    assert versions[0].version_id != versions[1].version_id


def test_daily_document_runs_resume_and_catch_up(spark, tmp_path, lake):
    def make_document(name: str) -> dict:
        return {"success": True, "data": {"name": name}}

    file_versions = [
        make_document_file_row("1.json", "2025-06-19 01:00", make_document("morning")),
        make_document_file_row("1.json", "2025-06-19 23:00", make_document("night")),
        make_document_file_row(
            "2.json", "2025-06-20 01:00", make_document("overwritten")
        ),
        make_document_file_row("2.json", "2025-06-20 02:00", '{"success": tr'),
        make_document_file_row("1.json", "2025-06-21 01:00", make_document("night")),
        make_document_file_row("2.json", "2025-06-22 01:00", make_document("mended")),
    ]
    data_dir = write_tables(tmp_path / "data", detail_files=file_versions * 2)
    assert rows(
        ingest_details(spark, data_dir, lake.root.path, date(2025, 6, 19)).select(
            "name"
        )
    ) == [("night",)]
    with crash_on_publish(6):
        ingest_details(spark, data_dir, lake.root.path)
    assert len(lake.details.batches()) == 3

    for _ in range(2):
        ingest_details(spark, data_dir, lake.root.path)
    assert list(lake.details.sizes().values()) == [1, 0, 1, 1]
    assert rows(lake.details.read().select("ingested_at", "data.name")) == [
        (at("2025-06-20"), "night"),
        (at("2025-06-22"), "night"),
        (at("2025-06-23"), "mended"),
    ]


def test_composite_keys_with_same_concatenation_do_not_collide(spark, lake):
    records = [
        record("1", 5, "23"),
        record("12", 5, "3"),
        record("", 5, "123"),
        record("1:1", 5, ""),
        record("1", 5, ""),
    ]
    listing_df = make_input_df(
        spark, "snapshot_files", [make_snapshot_row(1, "a.json", "2025-06-20", records)]
    )
    assert ingest_snapshot_files(listing_df, lake.playtime).count() == len(records)


def test_bronze_documents_preserves_all_schema_fields(spark, sample_data):
    original_df = Dataset(spark, sample_data).details
    files_df = original_df.select(
        "version_id",
        F.lit("1.json").alias("file_name"),
        F.col("ingested_at").alias("modified_at"),
        F.to_json(F.struct("success", "data")).alias("content"),
    )
    ingested_df = bronze_documents(
        files_df, F.col("version_id"), F.col("modified_at")
    ).select(*original_df.columns)
    assert sorted(ingested_df.collect()) == sorted(original_df.collect())


@pytest.fixture
def two_days(tmp_path) -> str:
    games = [record(1, 10, 100), record(2), record(None)]
    replies = [
        library_reply(1, 1, "2025-06-26 00:00", games),
        library_reply(2, 1, "2025-06-26 23:59:59", None),
        library_reply(3, 1, "2025-06-27 03:00", [*games, record(1, 20, 200)]),
    ]
    return write_tables(
        tmp_path / "data",
        bronze_playtime=[make_playtime_row(1, 1, 10, 100)] * 2,
        library_replies=replies,
    )


EXPECTED_TWO_RUNS = [
    (date(2025, 6, 26), 2, 1, 3, 2, 4),
    (date(2025, 6, 27), 1, 1, 4, 2, 6),
]


@pytest.mark.parametrize("crash_at", [3, 5, 7, 8, 9])
def test_daily_load_resumes_after_crash(spark, folder, two_days, crash_at):
    with crash_on_publish(crash_at):
        daily_playtime_load(spark, two_days, folder.path)
    assert rows(daily_playtime_load(spark, two_days, folder.path)) == EXPECTED_TWO_RUNS


def test_daily_load_is_idempotent(spark, folder, two_days):
    for _ in range(2):
        assert (
            rows(daily_playtime_load(spark, two_days, folder.path, date(2025, 6, 26)))
            == EXPECTED_TWO_RUNS[:1]
        )
    assert (
        rows(daily_playtime_load(spark, two_days, folder.path, date(2025, 6, 27)))
        == EXPECTED_TWO_RUNS
    )


def test_daily_load_ingests_late_arriving_replies(spark, tmp_path, folder):
    replies = [library_reply(5, 1, "2025-06-26 03:00", [record(1, 10, 100)])]
    daily_playtime_load(
        spark, write_tables(tmp_path / "data", library_replies=replies), folder.path
    )
    replies += [
        library_reply(1, 1, "2025-06-26 15:00", [record(1, 20, 200)]),
        library_reply(2, 2, "2025-06-26 03:00", [record(1, 5, 100)]),
        library_reply(3, 3, "2025-06-26 01:00", [record(None)]),
    ]
    data_dir = write_tables(tmp_path / "data", library_replies=replies)
    resumed, fresh = (
        rows(daily_playtime_load(spark, data_dir, out_dir))
        for out_dir in (folder.path, None)
    )
    assert resumed == fresh == [(date(2025, 6, 26), 4, 4, 4, 4, 4)]


def test_daily_load_reports_day_without_valid_replies(spark, tmp_path):
    replies = [library_reply(1, 1, "2025-06-26", {"response": {}})]
    data_dir = write_tables(
        tmp_path, bronze_playtime=[make_playtime_row(1, 1)], library_replies=replies
    )
    assert rows(daily_playtime_load(spark, data_dir)) == [
        (date(2025, 6, 26), 1, 0, 0, 0, 1)
    ]


def test_triggered_load_appends_each_requested_document_once(spark, tmp_path, lake):
    valid_document = {"success": True, "data": {"name": "Game"}}
    data_dir = write_tables(
        tmp_path / "data",
        snapshot_files=[
            make_snapshot_row(
                1, "a.json", "2025-06-20", [record(n) for n in (1, 1, 2, 3, 4)]
            ),
            make_snapshot_row(2, "a.json", "2025-06-20", [record(1)]),
        ],
        detail_replies=[
            detail_reply(1, "1", "2025-06-26", valid_document),
            detail_reply(2, "2", "2025-06-26", {"success": False}),
            detail_reply(3, "3", "2025-06-26", "null"),
            detail_reply(4, "9", "2025-06-26", valid_document),
        ],
    )
    with crash_on_publish(2):
        triggered_details_load(spark, data_dir, lake.root.path)
    outcomes = rows(triggered_details_load(spark, data_dir, lake.root.path))
    assert outcomes == [
        ("1", 2, "loaded", "Game"),
        ("2", 1, "unavailable", None),
        ("3", 1, "failed", None),
        ("4", 1, "no_reply", None),
    ]
    for stored_df in (lake.documents.files(), lake.details.read()):
        assert rows(stored_df.select("file_name")) == [("1.json",), ("2.json",)]
