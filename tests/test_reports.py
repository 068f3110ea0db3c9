"""Tests for monitoring, advisory and maintenance reports using small, hand-computed cases. All data is synthetic."""

import logging
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from playshelf.jobs import all_jobs
from playshelf.plans.loading import evolution
from playshelf.plans.monitoring.services import detect_failure_bursts
from playshelf.sources.lakehouse import Lakehouse
from playshelf.sources.schemas import HARDWARE_SCORES
from tests.support import (
    at,
    crash_on_publish,
    make_document_file_row,
    labels,
    library_reply,
    quote,
    make_playtime_row,
    record,
    rows,
    to_epoch_seconds,
    make_snapshot_row,
    make_details_row,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(
        name: str, options: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        return rows(
            all_jobs()[name](
                spark, write_tables(tmp_path / "data", **tables), **options or {}
            )
        )

    return run_job


def make_price_overview(cents: int, currency: str = "BRL", discount: int = 0) -> dict:
    price = {
        "currency": currency,
        "initial": str(cents),
        "final": str(cents),
        "discount_percent": str(discount),
    }
    return {"price_overview": price}


def test_calls_are_counted_by_outcome(run):
    cases = [
        ([record(1)], 200),
        ([record(1)], 500),
        (None, None),
        ("", 429),
        ("", 503),
        ("{", 200),
        ("{}", 200),
    ]
    responses = [
        library_reply(n, 1, "2025-06-26", body) | {"http_status": status}
        for n, (body, status) in enumerate(cases)
    ]
    assert {
        row[2]: row[3:] for row in run("service_health", library_replies=responses)
    } == {
        "usable": (2, 2 / 7),
        **dict.fromkeys(
            ["timeout", "throttled", "http_error", "unreadable", "empty"], (1, 1 / 7)
        ),
    }


def test_burst_detection_reports_outage_and_ignores_sporadic_failures(spark):
    epoch_seconds = F.col("id")
    is_failure = (epoch_seconds % 200 == 0) | epoch_seconds.between(60_000, 60_599)
    calls_df = spark.range(3 * 86_400).select(
        F.lit("store").alias("service"),
        F.timestamp_seconds(epoch_seconds).alias("fetched_at"),
        F.when(is_failure, "timeout").otherwise("usable").alias("outcome"),
    )
    outage = ("store", at("1970-01-01 16:40"), at("1970-01-01 16:49:59"), 600, 600, 1)
    assert rows(detect_failure_bursts(calls_df, 5, 3, 0.25)) == [outage]


def test_feed_outage_is_flagged_daily_and_recovery_is_not_anomalous(run):
    counts = {1: 4, 2: 4, 10: 4, 11: 1, 12: 9}
    quotes = [
        quote(day * 10 + n, "USD", f"2025-06-{day:02d}", "5")
        for day in counts
        for n in range(counts[day])
    ]
    daily_volumes = run(
        "daily_feed_volumes", {"as_of": date(2025, 6, 15)}, rate_quotes=quotes
    )
    assert [row[-1] for row in daily_volumes] == [
        "first",
        "usual",
        *["silent"] * 7,
        "usual",
        "low",
        "high",
        "silent",
        "silent",
    ]


def test_arrival_delay_uses_first_ingestion_time(run):
    play_times = [
        "2025-03-09 23:00",
        "2025-03-09 20:30",
        "2025-03-07",
        "2020-01-01",
        "2025-04-01",
    ]
    playtime = [
        make_playtime_row(1, 10, 5, to_epoch_seconds(played_at), "2025-03-10")
        for played_at in play_times
    ]
    playtime.append(
        make_playtime_row(1, 10, 5, to_epoch_seconds(play_times[0]), "2025-03-20")
    )
    assert run("play_arrival_delays", bronze_playtime=playtime) == [
        (date(2025, 3, 10), 3, 1, 72, 3)
    ]


def test_flags_playtime_increase_exceeding_elapsed_time(run):
    playtime = [
        make_playtime_row(1, 10, minutes, hour * 3600)
        for hour, minutes in ((0, 0), (1, 999), (2, 1064), (3, 1164))
    ]
    assert run("impossible_playtime", bronze_playtime=playtime) == [
        (1, 10, 1, 40, at("1970-01-01 03:00"))
    ]


def test_refresh_queue_includes_all_due_games(run):
    playtime = [make_playtime_row(account, 10) for account in range(4)] + [
        make_playtime_row(1, 20),
        make_playtime_row(1, 30),
        make_playtime_row(1, 40),
    ]
    details = [
        make_details_row(1, 10, "2025-06-16"),
        make_details_row(2, 30, "2025-06-28"),
        make_details_row(3, 40, "2025-07-01"),
    ]
    assert run(
        "details_refresh_queue",
        {"calls": 2},
        bronze_playtime=playtime,
        bronze_details=details,
    ) == [
        (1, 10, 4, at("2025-06-16"), 0.5, 2, True),
        (2, 20, 1, None, 1, 1, True),
        (3, 30, 1, at("2025-06-28"), 0.1, 0.1, False),
    ]


def test_undeclared_field_appears_in_changes_and_ratings_and_survives_compaction(
    spark, run, folder
):
    def make_file_version(day: int, rating: str) -> dict:
        page = {
            "store_appid": 10,
            "ratings": {"cero": {"rating": rating, "required_age": 12}},
        }
        return make_document_file_row(
            "10.json", f"2025-06-0{day}", {"success": True, "data": page}
        )

    run(
        "ingest_details",
        {"out_dir": folder.path},
        detail_files=[make_file_version(*args) for args in enumerate("ABBC", 1)],
    )
    jobs = all_jobs()
    changes_df = jobs["document_changes"](spark, folder.path).select(
        "ingested_at", "changed_fields"
    )
    assert rows(changes_df) == [
        (at("2025-06-03"), ["ratings"]),
        (at("2025-06-05"), ["ratings"]),
    ]
    assert rows(jobs["age_ratings"](spark, folder.path)) == [
        (10, "cero", "c", 12, [], 12)
    ]
    assert [
        count_after
        for *_, count_after in rows(jobs["compact_bronze_details"](spark, folder.path))
    ] == [1, 1, 0, 1]


def test_drifted_values_are_listed_verbatim_and_readable_by_name(spark, run, folder):
    records = '[{"appid": 1, "cloud": 1.50, "account_id": 9},'
    records += '{"appid": 2, "cloud": {"on": [true, null]}, "note": "[1]"}]'
    page = '{"data": {"store_appid": 5, "mac_requirements": {"minimum": "x"}, "genres": [{"id": 1, "rank": 1e3}]}}'
    snapshots = [make_snapshot_row(7, "a.json", "2025-06-19", records)] * 2
    pages = [make_document_file_row("5.json", "2025-06-19", page)]
    for _ in range(2):
        actual = run(
            "evolve_bronze_schema",
            {"out_dir": folder.path},
            snapshot_files=snapshots,
            detail_files=pages,
        )
        assert actual == [
            (
                "details",
                None,
                "5.json",
                at("2025-06-19"),
                "5",
                "data.genres[].rank",
                "1e3",
            ),
            ("playtime", 7, "a.json", at("2025-06-19"), "1", "cloud", "1.50"),
            ("playtime", 7, "a.json", at("2025-06-19"), "2", "cloud.on[]", "true"),
            ("playtime", 7, "a.json", at("2025-06-19"), "2", "note", "[1]"),
        ]
    evolved_df = evolution.read_evolved_playtime(Lakehouse.at(spark, folder.path))
    assert rows(evolved_df.select("appid", evolution.field("note"))) == [
        ("1", None),
        ("2", "[1]"),
    ]


def test_only_fully_ingested_snapshots_expire(run, folder):
    snapshots = [
        make_snapshot_row(1, "a.json", "2025-06-19", [record(10, 5, 100)]),
        make_snapshot_row(1, "b.json", "2025-06-20", [record(10, 500, None)]),
        make_snapshot_row(1, "c.json", "2025-06-21", {"0": record(20, 5, 100)}),
        make_snapshot_row(1, "d.json", "2025-06-22", [record(10, 5, 100)]),
        make_snapshot_row(2, "e.json", "2025-06-30", []),
    ]
    tables = {
        "snapshot_files": snapshots,
        "bronze_playtime": [make_playtime_row(1, 10, 5, 100)],
    }
    assert [row[-1] for row in run("landing_expiry_list", **tables)] == [
        "expire",
        "ingest_first",
        "inspect",
        "keep_newest",
        "keep",
    ]
    run("ingest_playtime", {"out_dir": folder.path}, **tables)
    assert (
        run("landing_expiry_list", {"bronze_dir": folder.path}, **tables)[1][-1]
        == "expire"
    )


def test_erasure_recovers_from_crash_and_stores_no_private_account_rows(
    run, folder, caplog
):
    private_body = {"response": {}}
    responses = [
        library_reply(1, 1, "2025-06-26", private_body),
        library_reply(2, 1, "2025-06-27", "<html>"),
    ]
    responses += [
        library_reply(3, 2, "2025-06-26", private_body),
        library_reply(4, 2, "2025-06-26", []),
    ]
    tables = {
        "library_replies": responses,
        "bronze_playtime": [make_playtime_row(account, 10) for account in (1, 1, 3, 3)],
    }
    with crash_on_publish(6):
        run("erase_private_accounts", {"out_dir": folder.path}, **tables)
    assert run("erase_private_accounts", {"out_dir": folder.path}, **tables) == [
        (1, True, 4, 0, 0, 0),
        (2, False, 0, 2, 0, 0),
        (3, False, 0, 0, 0, 2),
    ]
    for name in tables:
        assert (
            (folder / "erasure" / name)
            .read("account_id bigint")
            .filter("account_id = 1")
            .isEmpty()
        )

    responses.append(library_reply(5, 2, "2025-06-28", private_body))
    with caplog.at_level(logging.WARNING):
        assert run("erase_private_accounts", {"out_dir": folder.path}, **tables)[1] == (
            2,
            True,
            3,
            0,
            0,
            0,
        )
    assert caplog.text.count("may hold rows of erased accounts") == 3


def test_shortlist_excludes_dlc_incompatible_and_owned_games(run):
    app_types = {10: "game", 20: "game", 30: "game", 40: "dlc", 50: "game"}
    details = [
        make_details_row(
            n, n, type=app_type, genres=labels(1), **make_price_overview(n * 100)
        )
        for n, app_type in app_types.items()
    ]
    details[-1]["data"]["pc_requirements"] = {"minimum": "Memory: 64 GB"}
    playtime = [make_playtime_row(1, 10, 60, 5)] + [
        make_playtime_row(2, appid, 600 if appid > 20 else 60, 5) for appid in app_types
    ]
    assert run(
        "purchase_shortlist",
        {"min_owners": 1},
        bronze_playtime=playtime,
        bronze_details=details,
    ) == [(1, 1, 30, 1, 30, 10, 3), (1, 2, 20, 1, 20, 1, 20)]


def test_bundle_savings_are_null_when_a_game_is_unpriced(run):
    def make_package_groups(*package_ids: int) -> dict:
        offers = [
            {"packageid": str(package_id), "price_in_cents_with_discount": "2500"}
            for package_id in package_ids
        ]
        return {"package_groups": [{"subs": offers}]}

    details = [
        make_details_row(
            1, 10, **make_price_overview(1000), **make_package_groups(1, 2)
        ),
        make_details_row(2, 20, **make_price_overview(2000), **make_package_groups(1)),
        make_details_row(3, 30, is_free="true", **make_package_groups(1)),
        make_details_row(4, 40, is_free="false", **make_package_groups(2)),
    ]
    assert run("bundle_savings", bronze_details=details) == [
        (1, 3, 0, 25, 30, 5),
        (2, 2, 1, 25, None, None),
    ]


def test_reports_weekly_player_flow_and_trending_games(run):
    plays = [(1, "03"), (1, "10"), (2, "11"), (3, "12"), (2, "24")]
    playtime = [
        make_playtime_row(account, 10, 5, to_epoch_seconds(f"2025-03-{day}"))
        for account, day in plays
    ]
    week1, week2, week3, week4 = (
        date(2025, 3, 3) + timedelta(weeks=week) for week in range(4)
    )
    assert run(
        "weekly_player_flow", {"as_of": date(2025, 3, 31)}, bronze_playtime=playtime
    ) == [
        (10, week1, 1, 0, 0, 0),
        (10, week2, 2, 1, 0, 0),
        (10, week3, 0, 0, 0, 3),
        (10, week4, 0, 0, 1, 0),
    ]
    assert run("trending_games", bronze_playtime=playtime) == [
        (week2, 1, 10, 3, 2),
        (week4, 1, 10, 1, 1),
    ]


def test_time_to_first_play_right_censors_recent_acquisitions(run):
    playtime = [
        make_playtime_row(1, 1),
        make_playtime_row(1, 10, 0, 0, "2025-03-04"),
        make_playtime_row(1, 10, 5, 5, "2025-03-06"),
    ]
    playtime += [
        make_playtime_row(1, 20, 0, 0, "2025-03-04"),
        make_playtime_row(1, 30, 0, 0, "2025-03-09"),
    ]
    assert run("time_to_first_play", bronze_playtime=playtime) == [
        (None, 0, 3, 0, 1),
        (None, 2, 2, 1, 0.5),
        (None, 5, 1, 0, 0.5),
    ]


def test_price_levels_compare_the_same_games(run):
    details = [
        make_details_row(1, 10, **make_price_overview(1000)),
        make_details_row(2, 10, **make_price_overview(800, "USD")),
        make_details_row(3, 20, **make_price_overview(1, "USD")),
    ]
    levels = run(
        "regional_price_levels",
        bronze_details=details,
        rate_quotes=[quote(1, "USD", "2025-03-01", "5")],
    )
    assert levels == [("BRL", 1, pytest.approx(0.5)), ("USD", 1, pytest.approx(2))]


def test_sale_patterns_recommend_buying_at_max_discount(run):
    discounts = {10: [0, 50, 20], 20: [0, 0, 30], 30: [0]}
    details = [
        make_details_row(
            appid + day,
            appid,
            f"2025-04-0{day}",
            **make_price_overview(100, discount=discount),
        )
        for appid in discounts
        for day, discount in enumerate(discounts[appid], 1)
    ]
    assert run("sale_patterns", bronze_details=details) == [
        (10, 1, at("2025-04-02"), 0.5, 50, 20, "wait"),
        (20, 1, at("2025-04-03"), 0, 30, 30, "buy_now"),
        (30, 0, None, None, 0, 0, "never_on_sale"),
    ]


def test_reports_os_compatibility_and_memory_upgrade_gains(run):
    def make_game(appid: int, supports_mac: str, memory_gb: int) -> dict:
        requirements = {
            "platforms": {"windows": "true", "mac": supports_mac},
            "pc_requirements": {"minimum": f"Memory: {memory_gb} GB"},
        }
        return make_details_row(
            appid, appid, **requirements, **make_price_overview(appid * 10)
        )

    tables = {
        "bronze_details": [make_game(10, "true", 16), make_game(20, "false", 12)],
        "bronze_playtime": [
            make_playtime_row(1, 10, 30, 5),
            make_playtime_row(1, 20, 90, 5),
            make_playtime_row(1, 30),
        ],
    }
    assert run("library_by_system", **tables) == [
        (1, "linux", 0, 0, 3, 0),
        (1, "mac", 1, 1, 1, 0.25),
        (1, "windows", 2, 0, 1, 1),
    ]
    assert run("memory_upgrade_gains", **tables) == [(1, 12288, 1, 2), (1, 16384, 2, 3)]


def test_part_upgrade_gains_group_games_by_required_upgrade(spark, run, tmp_path):
    def make_game(appid: int, processor: str, graphics: str) -> dict:
        requirements = {"minimum": f"Processor: {processor}<br>Graphics: {graphics}"}
        return make_details_row(
            appid,
            appid,
            pc_requirements=requirements,
            **make_price_overview(appid * 10),
        )

    benchmarks = [
        (n, part_type, f"{part_type} {n}", n * 100)
        for n in (1, 2, 3)
        for part_type in ("cpu", "gpu")
    ]
    spark.createDataFrame(benchmarks, HARDWARE_SCORES).write.parquet(
        str(tmp_path / "data" / "hardware_scores.parquet")
    )
    details = [make_game(10, "CPU 1", "GPU 1"), make_game(20, "CPU 2", "GPU 1")]
    details += [make_game(30, "CPU 3", "any"), make_game(40, "CPU 2", "GPU 3")]
    tables = {
        "bronze_details": details,
        "bronze_playtime": [
            make_playtime_row(1, appid) for appid in (10, 20, 20, 30, 40)
        ],
    }
    assert run(
        "part_upgrade_gains", {"processor": "CPU 1", "graphics": "GPU 2"}, **tables
    ) == [(1, "both", 1, 4, 200, 300), (1, "processor", 2, 5, 300, None)]
    unknown_gpu_gains = run(
        "part_upgrade_gains", {"processor": "CPU 1", "graphics": "GPU 9"}, **tables
    )
    assert unknown_gpu_gains == [(1, "processor", 3, 9, 300, None)]


def test_refund_requires_purchase_within_two_weeks_and_under_two_hours_played(run):
    purchases = {
        10: ("06-17", 119),
        20: ("06-16", 0),
        30: ("06-30", 120),
        40: ("06-30", None),
        50: ("07-02", 0),
    }
    playtime = [make_playtime_row(1, 1)] + [
        make_playtime_row(1, n, minutes, 0, f"2025-{day}")
        for n, (day, minutes) in purchases.items()
    ]
    details = [
        make_details_row(appid, appid, **make_price_overview(appid * 100))
        for appid in purchases
    ]
    assert run(
        "refund_candidates", bronze_playtime=playtime, bronze_details=details
    ) == [(1, 10, at("2025-06-17"), 10, 119, 0), (1, 40, at("2025-06-30"), 40, 0, 13)]


def test_purchase_outcomes_use_only_the_initial_observation_window(run):
    details = [
        make_details_row(1, 10, **make_price_overview(6000)),
        make_details_row(2, 20, **make_price_overview(1000, discount=50)),
    ]
    details += [
        make_details_row(3, 30, **make_price_overview(2000, discount=30)),
        make_details_row(4, 40, **make_price_overview(100, discount=90)),
    ]
    playtime = [
        make_playtime_row(1, 1),
        make_playtime_row(1, 10, 0, 0, "2025-04-01"),
        make_playtime_row(1, 10, 600, 5, "2025-04-29"),
    ]
    playtime += [
        make_playtime_row(1, 20, 0, 0, "2025-04-01"),
        make_playtime_row(1, 20, 999, 5, "2025-04-30"),
    ]
    playtime += [
        make_playtime_row(1, 30, 60, 5, "2025-04-01"),
        make_playtime_row(1, 40, 0, 0, "2025-06-20"),
    ]
    assert run(
        "discount_purchase_outcomes", bronze_playtime=playtime, bronze_details=details
    ) == [(0, 1, 0, 60, 6), (50, 2, 0.5, 30, 30)]
