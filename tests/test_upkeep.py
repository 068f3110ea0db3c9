"""Tests for table maintenance with replayed, out-of-order and interrupted batches."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from playshelf.jobs import all_jobs
from playshelf.plans.entities import holdings
from playshelf.plans.periods import collect_distinct_months, filter_by_month
from playshelf.plans.upkeep.compaction import (
    compact_bronze_playtime,
    deduplicate_playtime,
    drop_unchanged_versions,
)
from playshelf.plans.upkeep.genre_totals import maintain_genre_totals
from playshelf.plans.upkeep.history import backfill_month_end_playtime
from playshelf.plans.upkeep.merges import (
    get_documents_table,
    get_holdings_table,
    merge_current_holdings,
    merge_documents,
    merge_holdings,
)
from playshelf.sources.dataset import Dataset
from tests.support import (
    copy_data_as_of,
    assert_matches,
    crash_on_publish,
    run_reference_sql,
    make_input_df,
    labels,
    make_playtime_row,
    rows,
    make_details_row,
    write_tables,
)


def test_merges_are_order_independent_and_idempotent(spark, awkward_data, folder):
    dataset = Dataset(spark, awkward_data)
    holdings_table = get_holdings_table(folder)
    documents_table = get_documents_table(folder)
    months = collect_distinct_months(dataset.playtime, "ingested_at")
    for batch_id, month in enumerate([*reversed(months), months[1]]):
        merge_holdings(
            holdings_table,
            f"batch-{batch_id}",
            filter_by_month(dataset.playtime, "ingested_at", month),
        )
        merge_documents(
            documents_table,
            f"batch-{batch_id}",
            filter_by_month(dataset.details, "ingested_at", month),
        )

    assert rows(holdings_table.read()) == rows(holdings(dataset.playtime))
    current_df = documents_table.read()
    summary_df = current_df.select(
        "appid", "version_id", "ingested_at", "data.name", "first_ingested_at"
    )
    assert_matches(summary_df, run_reference_sql("merge_current_details", awkward_data))
    assert (
        current_df.select(*dataset.details.columns).subtract(dataset.details).isEmpty()
    )


def test_merge_writes_only_keys_in_batch(spark, folder):
    table = get_holdings_table(folder)
    merge_holdings(
        table,
        "all",
        make_input_df(
            spark,
            "bronze_playtime",
            [make_playtime_row(n, 10, 5, 1) for n in range(500)],
        ),
    )
    merge_holdings(
        table,
        "one",
        make_input_df(spark, "bronze_playtime", [make_playtime_row(7, 10, 9, 2)]),
    )
    assert rows(table.changes.read_batch("one").select("account_id", "minutes")) == [
        (7, 9)
    ]
    assert table.read().count() == 500


@pytest.mark.parametrize(
    "name", ["merge_current_details", "merge_current_holdings", "maintain_genre_totals"]
)
def test_incomplete_month_is_reprocessed(spark, awkward_data, tmp_path, folder, name):
    job = all_jobs()[name]
    job(
        spark,
        copy_data_as_of(awkward_data, tmp_path / "earlier", "2025-03-15"),
        folder.path,
    )
    assert_matches(
        job(spark, awkward_data, folder.path), run_reference_sql(name, awkward_data)
    )


def test_merge_ingests_late_row_and_skips_processed_files(spark, tmp_path, folder):
    table_dir = tmp_path / "bronze_playtime.parquet"

    def append_and_merge(batch: str, row: dict) -> list[tuple]:
        make_input_df(spark, "bronze_playtime", [row]).coalesce(1).write.parquet(
            str(table_dir / batch)
        )
        return rows(
            merge_current_holdings(spark, str(tmp_path), folder.path).select(
                "account_id", "minutes"
            )
        )

    append_and_merge("march", make_playtime_row(1, 10, 5, 1))
    append_and_merge("april", make_playtime_row(2, 10, 7, 1, "2025-04-01"))
    assert append_and_merge("late", make_playtime_row(3, 10, 9, 1)) == [
        (1, 5),
        (2, 7),
        (3, 9),
    ]

    # Artificially corrupt the files, preserving their sizes and timestamps, so any reread would fail.
    for file in table_dir.glob("*/*.parquet"):
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert merge_current_holdings(spark, str(tmp_path), folder.path).count() == 3


def test_late_data_recomputes_affected_and_subsequent_months(spark, tmp_path, folder):
    def run_genre_totals(playtime: list[dict], details: list[dict]) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / "data", bronze_playtime=playtime, bronze_details=details
        )
        return rows(
            maintain_genre_totals(spark, data_dir, folder.path).drop("holdings")
        )

    march, april = date(2025, 3, 1), date(2025, 4, 1)
    playtime = [
        make_playtime_row(1, 10, 60, 5),
        make_playtime_row(2, 10, 1000, 6, "2025-04-01"),
    ]
    details = [make_details_row(1, 10, genres=labels(1))]
    assert run_genre_totals(playtime, details) == [(march, 1, 60), (april, 1, 1060)]
    playtime.append(make_playtime_row(3, 10, 7, 5))
    assert run_genre_totals(playtime, details) == [(march, 1, 67), (april, 1, 1067)]
    details.append(make_details_row(2, 10, "2025-03-20", genres=labels(2)))
    assert run_genre_totals(playtime, details) == [(march, 2, 67), (april, 2, 1067)]


@pytest.mark.parametrize("crash_at", [6, 7, 8])
def test_genre_change_reassigns_game_total_after_crash(
    spark, tmp_path, folder, crash_at
):
    data_dir = write_tables(
        tmp_path / "data",
        bronze_playtime=[
            make_playtime_row(1, 10, 60, 5),
            make_playtime_row(2, 10, 40, 5),
            make_playtime_row(2, 20),
            make_playtime_row(1, 10, 7, 6, "2025-04-01"),
        ],
        bronze_details=[
            make_details_row(1, 10, genres=labels(1, 2)),
            make_details_row(2, 10, "2025-04-01", genres=labels(2, 3)),
        ],
    )
    with crash_on_publish(crash_at):
        maintain_genre_totals(spark, data_dir, folder.path)
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    assert rows(maintain_genre_totals(spark, data_dir, folder.path)) == [
        (march, 1, 2, 100),
        (march, 2, 2, 100),
        (march, None, 1, 0),
        (april, 2, 2, 47),
        (april, 3, 2, 47),
        (april, None, 1, 0),
    ]


def test_month_end_backfill_overwrites_only_target_month(spark, tmp_path, folder):
    def run_backfill(minutes: int, as_of: date | None) -> list[tuple]:
        playtime = [
            make_playtime_row(1, 10, minutes, 5),
            make_playtime_row(1, 10, minutes * 2, 6, "2025-04-01"),
        ]
        data_dir = write_tables(tmp_path / str(minutes), bronze_playtime=playtime)
        return rows(
            backfill_month_end_playtime(spark, data_dir, folder.path, as_of).select(
                "as_of", "playtime_forever"
            )
        )

    march = date(2025, 3, 31)
    april = date(2025, 4, 30)
    assert run_backfill(60, None) == [(march, 1), (april, 2)]
    assert run_backfill(600, april) == [(march, 1), (april, 20)]


def test_compaction_preserves_keys_and_values_and_is_idempotent(spark, awkward_data):
    playtime_df = Dataset(spark, awkward_data).playtime
    compacted_df = deduplicate_playtime(playtime_df)
    key = F.struct("account_id", "appid", "rtime_last_played")
    assert playtime_df.select(key).subtract(compacted_df.select(key)).isEmpty()
    assert compacted_df.exceptAll(playtime_df).isEmpty()
    assert (
        deduplicate_playtime(compacted_df).count()
        == compacted_df.count()
        < playtime_df.count()
    )


def test_compaction_preserves_undeclared_columns(spark, folder):
    stored_df = make_input_df(
        spark, "bronze_playtime", [make_playtime_row(1, 10)] * 2
    ).withColumn("file_name", F.lit("a.json"))
    stored_df.write.parquet((folder / "bronze_playtime.parquet").path)
    compact_bronze_playtime(spark, folder.path, folder.path)
    assert rows(
        (folder / "bronze" / "playtime_compacted").read("file_name string")
    ) == [("a.json",)]


def test_compaction_preserves_versions_with_same_id_across_feeds(spark):
    unchanged_versions = [make_details_row(n, 10, f"2025-03-0{n}") for n in (1, 2, 3)]
    reply_versions = [
        make_details_row(1, 20, "2025-06-26"),
        make_details_row(2, 30, "2025-06-26"),
    ]
    compacted_df = drop_unchanged_versions(
        make_input_df(
            spark, "bronze_details", (unchanged_versions + reply_versions) * 2
        )
    )
    assert rows(compacted_df.select("data.store_appid", "version_id")) == [
        ("10", 1),
        ("10", 3),
        ("20", 1),
        ("30", 2),
    ]
