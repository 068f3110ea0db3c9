"""Tests for physical query plans: scan pruning, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF
from playshelf.jobs import all_jobs
from playshelf.operators import joins
from playshelf.operators.skew import HotKeys
from playshelf.plans.entities import game_genres, holdings, find_hot_accounts
from playshelf.plans.loading import ingest
from playshelf.plans.marts import gold, silver
from playshelf.sources.batches import KeyedTable
from playshelf.sources.dataset import (
    PARSE_TASKS_SETTING,
    Dataset,
    repartition_for_parsing,
)
from playshelf.sources.scratch import materialize
from tests.support import assert_matches, run_reference_sql, rows, settings

DISABLE_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table: a third of the rows are duplicates of one key and a third have a null key."""
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 0).when(remainder == 1, F.col("id"))
    value = F.when(remainder > 0, F.col("id"))
    return materialize(
        spark.range(0, 30_000, numPartitions=60).select(
            key.alias("key"), value.alias("value")
        )
    )


def test_holdings_read_five_columns_and_are_aggregated_without_a_sort(
    spark, sample_data, plan_of
):
    plan = plan_of(holdings(Dataset(spark, sample_data).playtime))
    [columns] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(columns.split(",")) == 5
    assert "Sort" not in plan


def test_current_documents_use_schema_pruning_and_partial_window_limit(
    spark, sample_data, plan_of
):
    plan = plan_of(game_genres(Dataset(spark, sample_data).details))
    [columns] = re.findall(r"ReadSchema: (.*)", plan)
    assert "genres" in columns and "detailed_description" not in columns
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_playtime_mart_shuffles_once_without_hot_accounts(spark, sample_data, plan_of):
    plan = plan_of(
        gold.get_latest_playtime(
            silver.cast_playtime(Dataset(spark, sample_data).playtime), AS_OF
        )
    )
    assert len(re.findall(r"^\(\d+\) \w*Exchange", plan, re.MULTILINE)) == 1


def test_hot_keys_are_isolated_without_losing_rows(facts):
    flagged_df = HotKeys(facts, "key").apply(
        lambda df, is_hot: df.withColumn("hot", F.lit(is_hot)), facts
    )
    assert rows(flagged_df.drop("hot")) == rows(facts)
    assert rows(flagged_df.filter("key = 0 OR key IS NULL").groupBy("hot").count()) == [
        (True, 20_000)
    ]
    assert flagged_df.filter("NOT hot").count() > 9_500


def test_detects_hot_accounts_in_generated_data_but_not_in_sample(
    spark, awkward_data, sample_data
):
    for table in ("playtime", "snapshot_files"):
        assert find_hot_accounts(
            getattr(Dataset(spark, awkward_data), table)
        ).hot_buckets
        assert not find_hot_accounts(
            getattr(Dataset(spark, sample_data), table)
        ).hot_buckets


def test_salted_join_matches_left_join_with_balanced_partitions(spark, facts):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-1, "e")], "key long, label string"
    )
    joined_df = joins.join_salted(facts, lookup_df, "key")
    assert rows(joined_df) == rows(facts.join(lookup_df, "key", "left"))
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) < sum(partition_sizes) / 4


def test_aqe_skew_join_applies_with_aggregated_lookup(spark, facts, plan_of):
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, DISABLE_BROADCAST_SETTINGS | skew_settings):
        joined_df = joins.join_lookup(facts, facts.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, facts, plan_of, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    with settings(spark, DISABLE_BROADCAST_SETTINGS):
        joined_df = joins.join_bounded_lookup(
            facts, spark.range(2).toDF("key"), "key", most_rows=2
        )
        assert ("Broadcast" in plan_of(joined_df), joined_df.count()) == (
            is_broadcast,
            30_000,
        )


def test_keyed_table_join_shuffles_only_the_batch(spark, folder, plan_of):
    table = KeyedTable(folder, "key bigint", ["key"])
    for batch_number in range(2):
        table.upsert(
            f"batch-{batch_number}", spark.range(batch_number, 1000).toDF("key")
        )
    batch_df = spark.range(999, 1001).toDF("key")
    with settings(
        spark, DISABLE_BROADCAST_SETTINGS | {"spark.sql.shuffle.partitions": "50"}
    ):
        for joined_df, expected_key in (
            (table.unseen(batch_df), 1000),
            (table.read(matching=batch_df), 999),
        ):
            plan = plan_of(joined_df)
            assert (
                "Bucketed: true" in plan
                and len(re.findall(r"^\(\d+\) \w*Exchange", plan, re.MULTILINE)) == 1
            )
            assert rows(joined_df) == [(expected_key,)]
    assert (
        table.buckets.read(
            list(table.changes.batches().values()), batch_df.limit(1)
        ).count()
        < 500
    )


def test_modified_at_lower_bound_is_pushed_down_to_content_scan(
    spark, sample_data, folder, monkeypatch, plan_of
):
    plans, to_bronze = [], ingest.bronze_documents
    monkeypatch.setattr(
        ingest,
        "bronze_documents",
        lambda *args: plans.append(plan_of(args[0])) or to_bronze(*args),
    )
    ingest.ingest_details(spark, sample_data, folder.path)
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*content", plans[0]
    )
    assert "GreaterThanOrEqual(modified_at" in pushed_filters


def test_repartitions_for_parsing_only_when_configured(spark):
    df = spark.range(0, 100, numPartitions=1)
    assert repartition_for_parsing(df) is df
    with settings(spark, {PARSE_TASKS_SETTING: "5"}):
        assert (
            repartition_for_parsing(df)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            == 5
        )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_playtime",
        "landing_expiry_list",
        "gold_playtime",
        "purchase_shortlist",
        "merge_current_holdings",
    ],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, monkeypatch, awkward_data, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, DISABLE_BROADCAST_SETTINGS | {PARSE_TASKS_SETTING: "3"}):
        assert_matches(
            all_jobs()[name](spark, awkward_data), run_reference_sql(name, awkward_data)
        )
