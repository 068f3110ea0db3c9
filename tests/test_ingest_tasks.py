"""Tests for how ingestion distributes input files across Spark tasks."""

from pyspark.sql import functions as F

from playshelf.plans.loading import ingest
from playshelf.session import get_task_count
from tests.support import record, make_snapshot_row, write_tables


def test_colocated_new_snapshots_are_parsed_across_all_tasks(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    original_parse = ingest.snapshot_records

    def count_partitions_and_parse(files_df):
        partition_counts.append(
            files_df.select(F.spark_partition_id()).distinct().count()
        )
        return original_parse(files_df)

    monkeypatch.setattr(ingest, "snapshot_records", count_partitions_and_parse)
    files = [
        make_snapshot_row(account, "a.json", "2025-06-19 03:00", [record(10)])
        for account in range(4 * get_task_count(spark))
    ]
    assert ingest.ingest_playtime(
        spark, write_tables(tmp_path, snapshot_files=files)
    ).count() == len(files)
    assert partition_counts == [get_task_count(spark)]
