"""Parse and land playtime snapshots, which capture an account's owned games and playtime as of one run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import json_text
from playshelf.functions.scalars import bind, integer
from playshelf.functions.times import run_stamp
from playshelf.operators.nested import with_non_null_column, drop_map_keys
from playshelf.operators.ranking import latest_per_key
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.lakehouse import Lakehouse
from playshelf.sources.landing import get_file_identity_columns, filter_json_files
from playshelf.sources.schemas import RECORD_FIELDS


def _extract_games_json(reply: Column) -> Column:
    return json_text.non_empty_array_or_null(
        json_text.value_at(reply, "response.games")
    )


def has_games(body_col: str) -> Column:
    """Check whether an owned-games response lists any games. False for failed, truncated, private or empty ones."""
    return _extract_games_json(json_text.parse(body_col)).isNotNull()


def owned_games_json(body_col: str) -> Column:
    """Extract the games array from an owned-games response as JSON, or null if it has no games."""
    return json_text.extract_json(body_col, _extract_games_json)


def extract_snapshots(responses: DataFrame) -> DataFrame:
    """Extract one snapshot file per valid owned-games response."""
    return with_non_null_column(responses, "content", owned_games_json("body")).select(
        "account_id",
        F.concat(run_stamp("fetched_at"), F.lit(".json")).alias("file_name"),
        F.col("fetched_at").alias("modified_at"),
        "content",
        "reply_id",
    )


def _has_nested_values(record: Column) -> Column:
    return F.exists(
        F.map_values(record),
        lambda value: value.startswith("{") | value.startswith("["),
    )


def snapshot_records(files: DataFrame) -> DataFrame:
    """Explode parseable snapshot files into records, with their source file and ``position`` in it.

    Declared fields become string columns, and the rest go into the ``extra_fields`` map. Once stringified, a nested
    value is indistinguishable from a string containing JSON, so such records also keep their JSON in
    ``nested_record``. Duplicate files in the listing produce duplicate records.
    """

    def zip_with_json(records: Column) -> Column:
        parsed = json_text.parse(json_text.quote_numbers("content"))
        elements_json = F.transform(
            json_text.elements(parsed), lambda element: F.to_json(element)
        )
        json_if_nested = F.when(
            F.exists(records, _has_nested_values), elements_json
        ).otherwise(F.array())
        return F.zip_with(
            records,
            json_if_nested,
            lambda record, record_json: F.struct(
                record.alias("record"), record_json.alias("text")
            ),
        )

    elements = F.posexplode(
        bind(json_text.array_records("content"), zip_with_json)
    ).alias("position", "element")
    records = filter_json_files(files).select(
        *get_file_identity_columns(files), elements
    )
    record = F.col("element.record")
    record_json = F.col("element.text")
    return (
        records.filter(record.isNotNull())
        .withColumns({name: record[name] for name in RECORD_FIELDS})
        .withColumn("extra_fields", drop_map_keys(record, RECORD_FIELDS))
        .withColumn(
            "nested_record",
            F.when(record_json.isNotNull() & _has_nested_values(record), record_json),
        )
        .drop("element")
    )


def describe_snapshots(files: DataFrame) -> DataFrame:
    """Add each snapshot's element count, valid record count and total minutes played."""
    minutes = F.transform(
        "elements", lambda record: integer(record["playtime_forever"])
    )
    null_total = F.lit(None).cast("bigint")
    return files.withColumn("elements", json_text.array_records("content")).withColumns(
        {
            "game_count": F.size("elements").cast("bigint"),
            "records": F.size(F.array_compact("elements")).cast("bigint"),
            "total_minutes": F.aggregate(
                minutes, null_total, lambda acc, x: F.coalesce(acc + x, acc, x)
            ),
        }
    )


def land_snapshots(lake: Lakehouse, responses: DataFrame) -> None:
    """Write snapshots from unprocessed owned-games responses to the landing folder."""
    lake.snapshots.land(
        responses,
        lambda unprocessed: extract_snapshots(repartition_for_parsing(unprocessed)),
        describe_snapshots,
    )


def get_games_to_fetch(files: DataFrame) -> DataFrame:
    """Return the games in each account's latest snapshot, with no fallback to an older one if it is unparseable."""
    join_keys = ["account_id", "file_name", "modified_at"]
    # Select the latest file from metadata alone to avoid shuffling the content of older files.
    latest_files = latest_per_key(
        filter_json_files(files).select(*join_keys),
        ["account_id"],
        ["modified_at", "file_name"],
    )
    elements = F.posexplode(json_text.array_or_object_records("content")).alias(
        "position", "record"
    )
    records = repartition_for_parsing(
        files.join(latest_files, join_keys, "left_semi")
    ).select("account_id", "file_name", elements)
    games = records.select(
        "account_id", "file_name", "position", F.col("record")["appid"].alias("appid")
    )
    return games.filter(F.col("appid").isNotNull()).distinct().drop("position")


def land_playtime_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the game list from each valid owned-games response as a JSON snapshot.

    Ingestion reads these snapshots, so it never sees failed, truncated or private responses. Snapshots are keyed by
    account and fetch time to the second; a later response in the same second overwrites the earlier one. Returns one
    row per landed snapshot with its game count and total minutes.
    """
    lake = Lakehouse.at(spark, out_dir)
    land_snapshots(lake, Dataset(spark, data_dir).library_replies)
    return lake.snapshots.manifest().select(
        "account_id", "file_name", "game_count", "total_minutes"
    )


def details_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games that the store client should fetch.

    Only each account's most recently modified snapshot is used, so games it no longer owns are not fetched. Returns
    one row per record in that snapshot that has an ``appid``, preserving the raw ID.
    """
    return get_games_to_fetch(Dataset(spark, data_dir).snapshot_files)
