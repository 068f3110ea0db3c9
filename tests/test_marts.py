"""Test the marts and their refresh entry points against hand-calculated results for a small library."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from playshelf.plans.activity.rankings import top_games_per_account
from playshelf.plans.loading.loads import daily_playtime_load, triggered_details_load
from playshelf.plans.marts import gold, silver
from playshelf.plans.marts.daily import inbound_to_marts
from playshelf.plans.marts.reading import read_marts_in_order
from playshelf.plans.marts.refresh import refresh_marts, replies_to_marts
from playshelf.sources.lakehouse import Lakehouse
from tests.support import (
    at,
    crash_on_publish,
    detail_reply,
    make_document_file_row,
    run_reference_sql,
    labels,
    library_reply,
    write_file,
    quote,
    make_playtime_row,
    record,
    rows,
    to_epoch_seconds,
    make_snapshot_row,
    make_details_row,
    write_tables,
)

MAY = to_epoch_seconds("2025-05-01")
JUNE = to_epoch_seconds("2025-06-01")
HISTORY = {
    "bronze_playtime": [
        make_playtime_row(1, 10, 60, MAY),
        make_playtime_row(1, 10, 90, JUNE),
        make_playtime_row(1, 10, 90, JUNE),
        make_playtime_row(1, 20, 30, MAY),
        make_playtime_row(1, 30),
        make_playtime_row(2, "n/a", 60, MAY),
    ],
    "bronze_details": [
        make_details_row(2, 10, "2025-03-01", genres=labels(9)),
        make_details_row(
            1,
            10,
            "2025-04-01",
            genres=labels(1, 2),
            categories=labels(5, 6),
            price_overview={"currency": "USD", "final": "35"},
        ),
        # Simulate clock skew with an ingestion timestamp far in the future.
        make_details_row(3, 20, "2200-01-01", genres=labels(2), is_free="false"),
    ],
    "rate_quotes": [
        quote(1, "USD", "2025-06-01", "5"),
        quote(2, "USD", "2025-06-02", "6.3"),
        quote(3, "USD", "2025-06-03", "9", 500),
    ],
}


def test_refresh_builds_expected_marts(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path / "data", **HISTORY)
    table_stats = rows(
        refresh_marts(spark, data_dir, folder.path, as_of=date(2025, 6, 11))
    )
    lake = Lakehouse.at(spark, folder.path)

    assert ("gold_bigtable", 3 * 4 + 3, 3) in table_stats
    assert rows(lake.read(gold.PLAYTIME)) == [
        (1, 10, 1.5, at("2025-06-01"), 10, 75),
        (1, 20, 0.5, at("2025-05-01"), 41, 25),
    ]
    assert rows(lake.read(gold.GENRES)) == [
        (1, "Label 1", 1, 1.5, [10]),
        (1, "Label 2", 2, 2, [10, 20]),
        (1, None, 1, None, [30]),
    ]
    assert rows(lake.read(gold.PRICES)) == [
        ("-", 20, 0, True, 1, 0),
        ("USD", 10, 0.35, None, 6.3, 2.21),
        (None, 30, None, None, None, None),
        (None, None, None, None, None, None),
    ]

    write_tables(tmp_path / "data", bronze_playtime=[make_playtime_row(5, 50, 60, MAY)])
    with crash_on_publish(8):
        refresh_marts(spark, data_dir, folder.path)
    assert lake.read(silver.PLAYTIME).count() == len(HISTORY["bronze_playtime"])
    refresh_marts(spark, data_dir, folder.path)
    assert rows(lake.read(gold.GENRES)) == [(5, None, 1, 1, [50])]


def test_strict_mode_leaves_missing_prices_and_rates_null(spark, tmp_path):
    def make_priced_row(appid: int, currency: str) -> dict:
        return make_details_row(
            appid,
            appid,
            is_free="false",
            price_overview={"currency": currency, "final": "200"},
        )

    unpriced_rows = [
        make_details_row(4, 4, is_free="false"),
        make_details_row(5, 5, is_free="true"),
    ]
    data_dir = write_tables(
        tmp_path,
        bronze_playtime=[make_playtime_row(1, appid) for appid in range(1, 6)],
        bronze_details=[
            make_priced_row(1, "USD"),
            make_priced_row(2, "BRL"),
            make_priced_row(3, "PEN"),
            *unpriced_rows,
        ],
        rate_quotes=HISTORY["rate_quotes"],
    )
    assert rows(gold.gold_prices(spark, data_dir, strict=True).drop("currency")) == [
        (1, 2, False, 6.3, 12.6),
        (2, 2, False, 1, 2),
        (3, 2, False, None, None),
        (4, None, False, 1, None),
        (5, 0, True, 1, 0),
    ]


def test_replies_to_marts_loads_exactly_once_after_crash(spark, tmp_path, folder):
    def make_document(genre: int, cents: int) -> dict:
        price = {"currency": "USD", "final": cents}
        return {
            "success": True,
            "data": {
                "store_appid": 20,
                "genres": labels(genre),
                "price_overview": price,
            },
        }

    data_dir = write_tables(
        tmp_path / "data",
        **HISTORY,
        library_replies=[
            library_reply(
                1, 1, "2025-06-26", [record(10, 999, JUNE), record(20, 600, JUNE)]
            ),
            library_reply(2, 3, "2025-06-27", [record(10), record(None)]),
        ],
        detail_replies=[
            detail_reply(8, "21", "2025-06-26", make_document(3, 100)),
            detail_reply(7, "20", "2025-06-27", make_document(4, 200)),
        ],
    )
    with crash_on_publish(6):
        replies_to_marts(spark, data_dir, folder.path)
    for _ in range(2):
        summary = rows(replies_to_marts(spark, data_dir, folder.path))
        assert summary == [
            (1, 3, 11.5, "Label 3", pytest.approx(2.21 + 6.3)),
            (2, 0, 0, None, 0),
            (3, 1, 0, None, 2.21),
        ]
    lake = Lakehouse.at(spark, folder.path)
    assert (lake.playtime.read().count(), lake.details.read().count()) == (6 + 3, 3 + 2)


def copy_with_replies_loaded(data_dir: str, path) -> str:
    """Copy a data directory with its replies loaded into the bronze tables, using plain Python instead of Spark."""
    playtime, details, quotes, replies = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in (
            "bronze_playtime",
            "bronze_details",
            "rate_quotes",
            "detail_replies",
        )
    )
    seen_keys = {
        (row["account_id"], row["appid"], row["rtime_last_played"]) for row in playtime
    }
    for snapshot in (
        run_reference_sql("landed_snapshots", data_dir)
        .sort_by("fetched_at")
        .to_pylist()
    ):
        for game in (
            json.loads(text)
            for text in snapshot["games"]
            if text and text.startswith("{")
        ):
            row = make_playtime_row(
                snapshot["account_id"],
                *map(game.get, ("appid", "playtime_forever", "rtime_last_played")),
            )
            key = row["account_id"], row["appid"], row["rtime_last_played"]
            if None in key or key not in seen_keys:
                seen_keys.add(key)
                playtime.append(row)

    next_version_id = max(row["version_id"] for row in details) + 1
    bodies_by_reply_id = {reply["reply_id"]: reply["body"] for reply in replies}
    for reply_id in run_reference_sql("land_detail_documents", data_dir)[
        "reply_id"
    ].to_pylist():
        [document] = json.loads(bodies_by_reply_id[reply_id], parse_int=str).values()
        if page := document.get("data"):
            fields = {name: page.get(name) for name in ("genres", "price_overview")}
            game = page.get("store_appid")
            is_free = str(page.get("is_free"))
            details.append(
                make_details_row(
                    next_version_id + reply_id,
                    game,
                    "2100-01-01",
                    is_free=is_free,
                    **fields,
                )
            )
    return write_tables(
        path, bronze_playtime=playtime, bronze_details=details, rate_quotes=quotes
    )


def test_refresh_and_reports_read_from_load_output_directory(spark, tmp_path, folder):
    document = {
        "success": True,
        "data": {"store_appid": 10, "name": "Game", "genres": labels(1)},
    }
    data_dir = write_tables(
        tmp_path / "data",
        library_replies=[library_reply(1, 7, "2025-06-26", [record(10, 90, MAY)])],
        detail_replies=[detail_reply(1, "10", "2025-06-26", document)],
    )
    daily_playtime_load(spark, data_dir, folder.path)
    triggered_details_load(spark, data_dir, folder.path)
    refresh_marts(spark, data_dir, folder.path, bronze_dir=folder.path)
    assert rows(Lakehouse.at(spark, folder.path).read(gold.GENRES)) == [
        (7, "Label 1", 1, 1.5, [10])
    ]
    assert rows(top_games_per_account(spark, folder.path)) == [(7, 1, 10, "Game", 90)]


def test_inbound_to_marts_loads_json_files_incrementally(spark, folder):
    inbound = folder / "inbound"

    def run_pipeline() -> list[tuple]:
        summaries_df = inbound_to_marts(
            spark, inbound.path, (folder / "lake").path, account_id=7, id_field="game"
        )
        return rows(summaries_df.drop("idle_days"))

    def make_document(genre: int, cents: int) -> dict:
        price = {"currency": "BRL", "final": cents}
        return {
            "success": True,
            "data": {"game": 10, "genres": labels(genre), "price_overview": price},
        }

    write_file(
        inbound,
        "playtime/2025-06-01_03-00-00.json",
        [record(10, 90, MAY), record(20)],
        "2025-06-01",
    )
    write_file(inbound, "details/10.json", make_document(1, 999), "2025-06-01")
    write_file(inbound, "details/20.json", {"success": False}, "2025-06-01")
    first_summary = (date(2025, 6, 1), 7, 1, 1.5, 9.99)
    assert run_pipeline() == [first_summary]

    write_file(
        inbound,
        "playtime/2025-06-02_03-00-00.json",
        [record(10, 120, JUNE), record(20)],
        "2025-06-02",
    )
    write_file(inbound, "details/10.json", make_document(2, 499), "2025-06-02")
    assert run_pipeline() == [first_summary, (date(2025, 6, 2), 7, 1, 2, 4.99)]


def test_daily_runs_use_rates_and_documents_as_of_run_date(spark, tmp_path, folder):
    def make_document(cents: int) -> dict:
        return {
            "success": True,
            "data": {
                "store_appid": 10,
                "price_overview": {"currency": "USD", "final": cents},
            },
        }

    def run_pipeline(run_date: date | None = None) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / "data",
            snapshot_files=snapshot_files,
            detail_files=detail_files * 2,
            rate_quotes=quotes,
        )
        return rows(inbound_to_marts(spark, data_dir, folder.path, run_date))

    played_at = to_epoch_seconds("2025-06-17 23:00")
    snapshot_files = [
        make_snapshot_row(
            1,
            "a.json",
            "2025-06-19",
            [record(10, 90, played_at), record(20, 30, 5), record(30)],
        )
    ]
    detail_files = [
        make_document_file_row(name, "2025-06-19", make_document(cents))
        for name, cents in (("10.json", 900), ("11.json", 100))
    ]
    detail_files.append(
        make_document_file_row("10.json.tmp", "2025-06-21", make_document(700))
    )
    quotes = [
        quote(1, "USD", "2025-06-19 23:59", "5"),
        quote(2, "USD", "2025-06-20", "6"),
    ]
    first_summary = (date(2025, 6, 19), 1, 2, 2, 2, 5)
    second_summary = (date(2025, 6, 21), 1, 2, 2, 4, 6)
    with crash_on_publish(8):
        run_pipeline(date(2025, 6, 19))
    assert run_pipeline() == [first_summary, second_summary]

    snapshot_files.append(
        make_snapshot_row(2, "late.json", "2025-06-19", [record(10, 60, played_at)])
    )
    assert (
        run_pipeline()
        == run_pipeline()
        == [first_summary, second_summary, (date(2025, 6, 21), 2, 1, 1, 4, 6)]
    )


def test_read_marts_in_order_filters_stored_marts_by_account(spark, tmp_path, folder):
    playtime = [
        make_playtime_row(1, 10, 60, 5),
        make_playtime_row(1, 20, 180, 5),
        make_playtime_row(2, 10, 120, 5),
    ]
    gold.gold_playtime(
        spark, write_tables(tmp_path / "data", bronze_playtime=playtime), folder.path
    )
    result_df = read_marts_in_order(
        spark, write_tables(tmp_path / "empty"), folder.path, account_id=1
    )
    assert result_df.select(
        "position", "account_position", "appid", "hours"
    ).collect() == [(1, 1, 20, 3), (3, 2, 10, 1)]
