"""Tests for the command-line interface."""

from datetime import date

import pytest

from playshelf import cli
from playshelf.functions.times import today
from playshelf.jobs import all_jobs
from tests.support import make_playtime_row, rows, to_epoch_seconds, write_tables


def test_passes_options_to_job_and_writes_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        bronze_playtime=[make_playtime_row(1, 10, 60, to_epoch_seconds("2025-01-01"))],
    )
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "gold_playtime",
            data_dir,
            "--as-of",
            "2025-01-11",
            "--out-dir",
            str(tmp_path / "lake"),
            "--result",
            result_path,
        ]
    )
    assert rows(spark.read.parquet(result_path).select("time_without_play")) == [(10,)]
    assert (tmp_path / "lake" / "gold" / "playtime").is_dir()


def test_every_job_has_subcommand_with_typed_options():
    parser = cli.build_parser()
    for name, job in all_jobs().items():
        assert parser.parse_args([name, "data"]).job is job
    assert parser.parse_args(
        ["daily_playtime_load", "data", "--run-date", "2025-06-26"]
    ).run_date == date(2025, 6, 26)
    assert (
        parser.parse_args(["gold_genres", "data", "--no-list-games"]).list_games
        is False
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["games_fit_pc", "data", "--memory-mb", "plenty"])


def test_scheduled_job_defaults_to_today_and_document_loaders_accept_id_field():
    parser = cli.build_parser()
    assert parser.parse_args(["refresh_marts", "data"]).as_of == today()
    for name in (
        "land_detail_documents",
        "ingest_details",
        "triggered_details_load",
        "replies_to_marts",
    ):
        assert (
            parser.parse_args([name, "data", "--id-field", "game"]).id_field == "game"
        )


@pytest.mark.parametrize(
    ("order", "first"), [([], "20"), (["--order-by", "appid:desc"], "30")]
)
def test_prints_mart_in_sort_order(spark, tmp_path, capsys, order, first):
    playtime = [
        make_playtime_row(1, appid, minutes, 5)
        for appid, minutes in ((10, 60), (20, 600), (30, 6))
    ]
    cli.main(
        [
            "gold_playtime",
            write_tables(tmp_path, bronze_playtime=playtime),
            "--rows",
            "1",
            *order,
        ]
    )
    assert capsys.readouterr().out.splitlines()[3].split("|")[2].strip() == first
