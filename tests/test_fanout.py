"""Tests for deferring the explode of label arrays until write time."""

from pathlib import Path

import pytest

from playshelf.plans.marts import gold
from playshelf.plans.marts.refresh import replies_to_marts
from playshelf.sources import fanout
from playshelf.sources.fanout import ExplodedFrame
from playshelf.sources.lakehouse import Lakehouse
from tests.support import (
    at,
    labels,
    library_reply,
    make_playtime_row,
    record,
    rows,
    settings,
    make_details_row,
    write_tables,
)

MOMENT = at("2025-03-03 03:00")
EARLY = at("1700-01-01 00:00")
PACKED_ROWS = [
    (1, "é", ["a", None, "a"], MOMENT, [(1, "x"), (2, None), (2, None)]),
    (2, None, None, None, None),
    (3, "", [], EARLY, []),
    (4, "é", ["b"], MOMENT, [(3, "y"), None]),
]
EXPLODED_ROWS = [
    (1, 1, "x", "é", ["a", None, "a"], MOMENT),
    (1, 2, None, "é", ["a", None, "a"], MOMENT),
    (1, 2, None, "é", ["a", None, "a"], MOMENT),
    (2, None, None, None, None, None),
    (3, None, None, "", [], EARLY),
    (4, 3, "y", "é", ["b"], MOMENT),
    (4, None, None, "é", ["b"], MOMENT),
]


def make_fanned_out(spark, packed_rows) -> ExplodedFrame:
    schema = "n long, name string, words array<string>, at timestamp, labels array<struct<id: long, label: string>>"
    columns = ["n", "id", "label", "name", "words", "at"]
    return ExplodedFrame(
        spark.createDataFrame(packed_rows, schema).coalesce(1), "labels", columns
    )


@pytest.mark.parametrize(
    ("reachable", "group_bytes"), [(True, 1), (True, 10**6), (False, 10**6)]
)
def test_arrow_and_spark_writers_explode_labels(
    spark, folder, monkeypatch, reachable, group_bytes
):
    monkeypatch.setattr(fanout, "_arrow_reaches", lambda _: reachable)
    monkeypatch.setattr(fanout, "ROW_GROUP_BYTES", group_bytes)
    table = make_fanned_out(spark, PACKED_ROWS)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        table.write(folder)
    written_df = spark.read.parquet(folder.path)
    assert written_df.schema.simpleString() == table.schema.simpleString()
    assert rows(written_df) == EXPLODED_ROWS


def test_empty_table_preserves_columns(spark, folder):
    table = make_fanned_out(spark, [])
    table.write(folder)
    written_df = spark.read.parquet(folder.path)
    assert (written_df.columns, written_df.count()) == (table.columns, 0)


def test_discards_output_of_failed_task_attempt(spark, folder, monkeypatch):
    original_write_file = fanout._write_file

    def write_twice(uri, explode_column, columns, batches):
        batches = list(batches)
        list(original_write_file(uri, explode_column, columns, iter(batches)))
        yield from original_write_file(uri, explode_column, columns, iter(batches))

    monkeypatch.setattr(fanout, "_write_file", write_twice)
    target = folder / "100% odd name"
    make_fanned_out(spark, PACKED_ROWS).write(target)
    assert len(list(Path(target.path).rglob("*.parquet"))) == 1
    assert rows(spark.read.parquet(target.path)) == EXPLODED_ROWS


def test_refresh_joins_each_playtime_row_once(spark, tmp_path, folder, monkeypatch):
    joined_dfs, original_join = [], gold.join_salted
    monkeypatch.setattr(
        gold,
        "join_salted",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    data_dir = write_tables(
        tmp_path / "data",
        bronze_playtime=[make_playtime_row(1, 10, 60, 5)],
        bronze_details=[
            make_details_row(1, 10, genres=labels(1, 2), categories=labels(3, 4, 5))
        ],
        library_replies=[library_reply(1, 2, "2025-06-26 03:00", [record(10, 120, 6)])],
    )
    assert rows(replies_to_marts(spark, data_dir, folder.path)) == [
        (1, 1, 1, "Label 1", 0),
        (2, 1, 2, "Label 1", 0),
    ]
    assert Lakehouse.at(spark, folder.path).read(gold.BIGTABLE).count() == 12
    assert [df.count() for df in joined_dfs] == [2]
