"""Tests for folders, batch tables and catalog tables under failures, retries and overwrites."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from playshelf.sources.batches import BATCH_COLUMN, BatchFolder, KeyedTable
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse, Table
from playshelf.sources.scratch import get_shared_root
from tests.support import crash_on_publish, rows, settings

PAIRS_SCHEMA = "key int, value string"
TABLE = Table("gold", "things", "It's a comment")


def test_batch_append_is_atomic_and_idempotent(spark, folder):
    table = BatchFolder(folder, PAIRS_SCHEMA)
    assert rows(table.read()) == []
    table.append("first", spark.createDataFrame([(1, "a")], PAIRS_SCHEMA))
    with crash_on_publish(1):
        table.append("second", spark.createDataFrame([(2, "b")], PAIRS_SCHEMA))
    assert rows(table.read()) == [(1, "a")]

    for _ in range(2):
        table.append("second", spark.createDataFrame([(2, "b")], PAIRS_SCHEMA))
    table.append("none", table.empty())
    assert rows(table.read()) == [(1, "a"), (2, "b")]
    assert list(table.sizes().items()) == [("first", 1), ("second", 1), ("none", 0)]


def test_multi_batch_write_publishes_batches_in_order(spark, folder):
    table = BatchFolder(folder, PAIRS_SCHEMA)

    def write_batches() -> None:
        with table.writing_each(["b", "none", "a"]) as target:
            pairs_df = spark.createDataFrame([(1, "a"), (2, "b")], PAIRS_SCHEMA)
            pairs_df.withColumn(BATCH_COLUMN, pairs_df.value).write.partitionBy(
                BATCH_COLUMN
            ).parquet(target.path)

    with crash_on_publish(2):
        write_batches()
    assert rows(table.read()) == [(2, "b")]
    write_batches()
    assert list(table.sizes().items()) == [("b", 1), ("none", 0), ("a", 1)]


def test_batch_is_not_visible_until_published(spark, folder):
    table = BatchFolder(folder, PAIRS_SCHEMA)
    with table.writing("first") as target:
        spark.createDataFrame([(1, "a")], PAIRS_SCHEMA).write.parquet(target.path)
        assert rows(table.read()) == []
    assert rows(table.read()) == [(1, "a")]


def test_rejects_path_traversal_in_batch_name(folder):
    with pytest.raises(ValueError):
        BatchFolder(folder, PAIRS_SCHEMA).writing("../elsewhere")


def test_compaction_preserves_upserts(spark, folder):
    table = KeyedTable(folder, PAIRS_SCHEMA, ["key"], compact_every=2)
    expected_state = {}
    for batch_id in range(5):
        updates = {batch_id: f"new {batch_id}", 0: f"changed {batch_id}"}
        previous_rows = sorted(expected_state.items())
        for _ in range(2):
            table.upsert(
                f"batch-{batch_id}",
                spark.createDataFrame(list(updates.items()), PAIRS_SCHEMA),
            )
        expected_state |= updates
        assert rows(table.read()) == sorted(expected_state.items())
        assert rows(table.read(before=f"batch-{batch_id}")) == previous_rows
    assert all("compacted" in path for path in table.read().inputFiles())


def test_compaction_does_not_rewrite_large_older_batch(spark, folder):
    table = KeyedTable(folder, PAIRS_SCHEMA, ["key"], compact_every=2)
    table.upsert(
        "large",
        spark.range(20_000).selectExpr("int(id) AS key", "sha1(string(id)) AS value"),
    )
    for batch_id in range(3):
        table.upsert(
            f"small-{batch_id}",
            spark.createDataFrame([(batch_id, "new")], PAIRS_SCHEMA),
        )
    assert any("-large/" in path for path in table.read().inputFiles())
    assert rows(table.read().groupBy(F.col("value") == "new").count()) == [
        (False, 19_997),
        (True, 3),
    ]


def test_multi_table_publish_stays_consistent_after_failure(spark, folder):
    lake = Lakehouse.at(spark, folder.path)
    tables = [TABLE, Table("gold", "others", "More things")]
    lake.publish(old_generations := lake.write(dict.fromkeys(tables, spark.range(1))))
    with mock.patch.object(Lakehouse, "_point_at", side_effect=OSError), pytest.raises(
        OSError
    ):
        lake.publish(lake.write(dict.fromkeys(tables, spark.range(2))))
    assert [lake.last_written(table).count() for table in tables] == [2, 2]
    assert {stale.path for stale in lake.superseded()} == {
        generation.folder.path for generation in old_generations
    }


def test_dataset_preserves_existing_session_config(spark, folder):
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        Dataset(spark, folder.path)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"


def test_table_replace_is_atomic(spark, folder):
    lake = Lakehouse.at(spark, folder.path)
    lake.replace(TABLE, spark.createDataFrame([(1, "a")], PAIRS_SCHEMA))
    with crash_on_publish(1):
        lake.replace(TABLE, spark.createDataFrame([(2, "b")], PAIRS_SCHEMA))
    assert rows(lake.read(TABLE)) == [(1, "a")]
    assert rows(
        lake.replace(TABLE, spark.createDataFrame([(2, "b")], PAIRS_SCHEMA))
    ) == [(2, "b")]
    assert rows(
        lake.replace(TABLE, spark.range(1).withColumn("other", F.lit(True)))
    ) == [(0, True)]
    assert spark.catalog.getTable(lake.name_of(TABLE)).description == TABLE.comment
    assert rows(lake.last_written(TABLE)) == [(0, True)]


def test_redeclaring_table_refreshes_files_and_location(spark, folder):
    lake = Lakehouse.at(spark, folder.path)
    old_source = BatchFolder(folder / "one", PAIRS_SCHEMA)
    new_source = BatchFolder(folder / "other", PAIRS_SCHEMA)
    for batch_id, (source, expected_count) in enumerate(
        [(old_source, 1), (old_source, 2), (new_source, 1)]
    ):
        source.append(
            f"batch-{batch_id}", spark.createDataFrame([(batch_id, "a")], PAIRS_SCHEMA)
        )
        assert (
            lake.declare(TABLE, source.read().schema, source.folder).count()
            == expected_count
        )


def test_replace_days_overwrites_only_specified_partitions(spark, folder):
    lake = Lakehouse.at(spark, folder.path)
    schema = "day date, value string"
    first, second, third = (date(2025, 1, day) for day in (1, 2, 3))
    lake.replace_days(
        TABLE,
        spark.createDataFrame([(first, "a"), (second, "b"), (third, "c")], schema),
        "day",
        [first, second, third],
    )
    result_df = lake.replace_days(
        TABLE, spark.createDataFrame([(second, "new")], schema), "day", [second, third]
    )
    assert rows(result_df) == [(first, "a"), (second, "new")]


def test_declared_schemas_resolve_columns_by_name(spark, folder):
    stored_df = spark.sql(
        "SELECT named_struct('added', 'x', 'name', 'Game') AS data, 5L AS version_id"
    )
    stored_df.write.parquet((folder / "bronze_details.parquet").path)
    dataset = Dataset(spark, folder.path)
    assert rows(
        dataset.details.select("version_id", "data.name", "data.type", "success")
    ) == [(5, "Game", None, None)]
    assert "added" not in dataset.details.select("data.*").columns
    assert rows(dataset.as_stored("bronze_details").select("data.added")) == [("x",)]
    with pytest.raises(FileNotFoundError):
        dataset.location("snapshot_files")


def test_shared_root_requires_checkpoint_dir_except_in_local_mode():
    spark = mock.Mock()
    spark.conf.get.return_value = "hdfs://cluster/shared"
    assert get_shared_root(spark).path == "hdfs://cluster/shared/playshelf"

    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(spark)
    spark.sparkContext.master = "local[2]"
    get_shared_root(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()
