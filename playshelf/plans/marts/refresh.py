"""Entry points that rebuild all marts from bronze or from raw API responses."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import AS_OF
from playshelf.functions.scalars import hundredths
from playshelf.operators.joins import join_lookup
from playshelf.operators.ranking import first_per_key
from playshelf.plans.entities import HOLDING_KEY
from playshelf.plans.loading.ingest import bootstrap_from_history
from playshelf.plans.loading.loads import load_documents, load_playtime
from playshelf.plans.loading.registration import register_bronze
from playshelf.plans.marts import gold, silver
from playshelf.session import run_concurrently
from playshelf.sources import schemas
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse, Table
from playshelf.sources.scratch import materialize


def rebuild_marts(
    lake: Lakehouse,
    playtime: DataFrame,
    details: DataFrame,
    quotes: DataFrame,
    as_of: date,
) -> list[Table]:
    """Rebuild silver from the bronze tables, and gold from silver.

    Bronze is read once, so all tables reflect the same input. No table is published until all are written.
    """
    generations = lake.write(
        {
            silver.PLAYTIME: silver.cast_playtime(playtime),
            silver.DETAILS: silver.clean_details(details),
        }
    )
    silver_playtime, silver_details = (generation.read() for generation in generations)
    holdings = materialize(gold.get_latest_hours(silver_playtime))
    generations += lake.write(
        {
            gold.BIGTABLE: gold.build_wide_table(silver_playtime, silver_details),
            gold.DIM: gold.build_game_dimension(silver_playtime, silver_details),
            gold.PLAYTIME: gold.get_latest_playtime(silver_playtime, as_of),
            gold.GENRES: gold.aggregate_by_label(holdings, silver_details, "genres"),
            gold.CATEGORIES: gold.aggregate_by_label(
                holdings, silver_details, "categories"
            ),
            gold.PRICES: gold.convert_owned_game_prices(
                silver_playtime, silver_details, quotes
            ),
        }
    )
    lake.publish(generations)
    return [generation.table for generation in generations]


def compute_table_stats(lake: Lakehouse, table: Table) -> DataFrame:
    """Return one row with a written table's row count and distinct game count."""
    df = lake.read(table)
    if "appids" in df.columns:
        game_refs = df.select(F.posexplode("appids").alias("position", "appid"))
    else:
        game_refs = df.withColumnRenamed("store_appid", "appid").withColumn(
            "position", F.lit(0)
        )
    return game_refs.agg(
        F.lit(f"{table.layer}_{table.name}").alias("table_name"),
        F.count_if(F.col("position") == 0).alias("row_count"),
        F.count_distinct("appid").alias("games"),
    )


def build_account_summary(lake: Lakehouse) -> DataFrame:
    """Summarize each account's game count, hours, most played genre and library value from the written tables."""
    holdings = lake.read(silver.PLAYTIME).select(*HOLDING_KEY).distinct()
    libraries = (
        join_lookup(
            holdings, lake.read(gold.PRICES).select("appid", "price_brl"), "appid"
        )
        .groupBy("account_id")
        .agg(
            F.count("appid").alias("games"),
            (F.sum(hundredths("price_brl")) / 100).alias("library_brl"),
        )
    )
    playtime_by_account = lake.read(gold.PLAYTIME).groupBy("account_id")
    hours = playtime_by_account.agg(
        (F.sum(hundredths("playtime_forever")) / 100).alias("hours")
    )
    genres = (
        lake.read(gold.GENRES)
        .select("account_id", F.col("genres").alias("top_genre"), "playtime_total")
        .dropna()
    )
    top_genres = first_per_key(
        genres, ["account_id"], [F.desc("playtime_total"), "top_genre"]
    )
    accounts = libraries.join(hours, "account_id", "left").join(
        top_genres, "account_id", "left"
    )
    return accounts.select(
        "account_id", "games", "hours", "top_genre", "library_brl"
    ).fillna(0)


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    bronze_dir: str | None = None,
) -> DataFrame:
    """Rebuild the two silver and six gold tables; run this after the load jobs.

    Bronze is read from ``bronze_dir`` (e.g. the load jobs' output directory), which defaults to ``data_dir``. Readers
    see the old tables until all eight new ones are written. Returns a row per table with its row count and distinct
    game count.
    """
    bronze = Dataset(spark, bronze_dir or data_dir)
    lake = Lakehouse.at(spark, out_dir)
    folders = bronze.location("bronze_playtime"), bronze.location("bronze_details")
    tables = rebuild_marts(
        lake,
        *register_bronze(lake, *folders),
        Dataset(spark, data_dir).rate_quotes,
        as_of,
    )
    return reduce(
        DataFrame.unionByName, [compute_table_stats(lake, table) for table in tables]
    )


def replies_to_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    id_field: str = schemas.GAME_ID,
) -> DataFrame:
    """Run both bronze loads and the mart refresh end to end.

    This populates a new output directory, or updates a stale one, without a scheduler. Returns a row per account:
    games owned, hours played, the most played genre and the library's value in BRL. ``id_field`` is the document
    field that holds the game id.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, out_dir)

    def ingest_playtime() -> None:
        responses = data.library_replies
        bootstrap_from_history(lake.playtime, data, "bronze_playtime")
        load_playtime(lake, responses)

    def ingest_details() -> None:
        bootstrap_from_history(lake.details, data, "bronze_details")
        load_documents(lake, data.detail_replies, id_field)

    run_concurrently(spark, lambda task: task(), [ingest_playtime, ingest_details])
    rebuild_marts(
        lake,
        *register_bronze(lake, lake.playtime.folder, lake.details.folder),
        data.rate_quotes,
        as_of,
    )
    return build_account_summary(lake)
