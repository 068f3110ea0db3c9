"""Tests for writing the wide table."""

import pytest
from pyspark.sql import functions as F

from playshelf.plans.marts import gold
from playshelf.sources import fanout
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse
from tests.support import (
    labels,
    make_playtime_row,
    rows,
    settings,
    make_details_row,
    write_tables,
)


def test_wide_table_explodes_after_join_and_preserves_all_rows(
    spark, tmp_path, monkeypatch
):
    joined_dfs, original_join = [], gold.join_salted
    monkeypatch.setattr(
        gold,
        "join_salted",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    playtime = [
        make_playtime_row(1, 10),
        make_playtime_row(1, 10),
        make_playtime_row(2, 20),
        make_playtime_row(3, 30),
        make_playtime_row(4, None),
    ]
    details = [
        make_details_row(1, 10, name="A", genres=labels(1, 2), categories=labels(3, 4)),
        make_details_row(2, 20, name="B"),
    ]
    data_dir = write_tables(tmp_path, bronze_playtime=playtime, bronze_details=details)
    wide_df = gold.gold_bigtable(spark, data_dir).select(
        "account_id", "appid", "name", "id_genres", "id_categories"
    )
    labelled_rows = [
        (1, 10, "A", genre, category) for genre in (1, 2) for category in (3, 3, 4, 4)
    ]
    unlabelled_rows = [
        (2, 20, "B", None, None),
        (3, 30, None, None, None),
        (4, None, None, None, None),
    ]
    assert rows(wide_df) == labelled_rows + unlabelled_rows
    assert [df.count() for df in joined_dfs] == [5]


def test_game_text_columns_are_not_sent_to_writer_per_row(spark, tmp_path, monkeypatch):
    bytes_sent = spark.sparkContext.accumulator(0)
    original_write_file = fanout._write_file

    def count_bytes_and_write(uri, by, columns, batches):
        batches = list(batches)
        bytes_sent.add(sum(batch.nbytes for batch in batches))
        yield from original_write_file(uri, by, columns, iter(batches))

    monkeypatch.setattr(fanout, "_write_file", count_bytes_and_write)
    num_accounts, text = 10_000, "x" * 2_000
    data_dir = write_tables(
        tmp_path,
        bronze_playtime=[
            make_playtime_row(account_id, 10) for account_id in range(num_accounts)
        ],
        bronze_details=[
            make_details_row(1, 10, short_description=text, genres=labels(1, 2))
        ],
    )
    counts_df = (
        gold.gold_bigtable(spark, data_dir)
        .groupBy("id_genres", "short_description")
        .count()
    )
    assert rows(counts_df) == [(1, text, num_accounts), (2, text, num_accounts)]
    assert 0 < bytes_sent.value < num_accounts * len(text) / 4


@pytest.mark.parametrize(
    ("group_bytes", "group_rows"), [(1, 10**6), (10**6, 5), (500, 20)]
)
def test_game_columns_stay_aligned_across_batches_and_row_groups(
    spark, tmp_path, monkeypatch, group_bytes, group_rows
):
    monkeypatch.setattr(fanout, "ROW_GROUP_BYTES", group_bytes)
    monkeypatch.setattr(fanout, "ROW_GROUP_ROWS", group_rows)
    appids = [None, *range(1, 40), *[7] * 20]
    data_dir = write_tables(
        tmp_path,
        bronze_playtime=[
            make_playtime_row(account_id, appid)
            for account_id in range(20)
            for appid in appids
        ],
        bronze_details=[
            make_details_row(
                appid,
                appid,
                name=f"Game {appid}",
                genres=labels(*range(appid % 4)),
                supported_languages=f"A, {appid}",
            )
            for appid in range(1, 30)
        ],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        written_df = gold.gold_bigtable(spark, data_dir)
    assert rows(written_df) == rows(
        gold.build_wide_table(*gold._build_silver(Dataset(spark, data_dir))).rows()
    )


def test_highly_compressed_table_is_read_with_bounded_rows_per_partition(spark, folder):
    cores = spark.sparkContext.defaultParallelism
    label_array = F.transform(
        F.sequence(F.lit(1), F.lit(100)), lambda x: F.struct(x.alias("label"))
    )
    nested_df = spark.range(cores * 40_000, numPartitions=cores * 4).withColumn(
        "labels", label_array
    )
    table = fanout.ExplodedFrame(nested_df, "labels", ["id", "label"])
    written_df = Lakehouse.at(spark, (folder / "100% odd name").path).replace(
        gold.BIGTABLE, table
    )
    assert written_df.columns == table.columns
    counts_df = written_df.groupBy("id").agg(F.count("*").alias("copies"))
    assert rows(counts_df.groupBy("copies").count()) == [(100, cores * 40_000)]
    assert (
        max(
            row_count
            for _, row_count in rows(written_df.groupBy(F.spark_partition_id()).count())
        )
        <= 2_000_000
    )
