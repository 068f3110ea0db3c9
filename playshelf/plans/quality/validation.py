"""Detect invalid playtime rows that would cause silent nulls or misleading values in the marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.scalars import integer
from playshelf.functions.times import utc_date
from playshelf.plans.entities import HOLDING_KEY, get_consecutive_readings
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse, Table

CLEAN = Table(
    "silver", "playtime_clean", "The bronze playtime rows that pass every check"
)
QUARANTINE = Table(
    "silver",
    "playtime_quarantine",
    "The other bronze playtime rows, with the first check each fails",
)
OK = "ok"


def playtime_validation_result() -> Column:
    """Return the name of the first check that a bronze playtime row fails, or ``ok``."""
    minutes = F.coalesce(integer("playtime_forever"), F.lit(-1))
    played_at = F.coalesce(integer("rtime_last_played"), F.lit(-1))
    return (
        F.when(integer("appid").isNull(), "bad_appid")
        .when(minutes < 0, "bad_minutes")
        .when(played_at < 0, "bad_time")
        .when(F.timestamp_seconds(played_at) > F.col("ingested_at"), "future_time")
        .when((played_at == 0) & (minutes > 0), "minutes_without_time")
        .otherwise(OK)
    )


def count_validation_results(validated: DataFrame) -> DataFrame:
    """Count rows and distinct accounts per ingest date and ``verdict``."""
    return validated.groupBy(
        utc_date("ingested_at").alias("ingest_date"), "verdict"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("account_id").alias("accounts"),
    )


def find_impossible_increases(playtime: DataFrame, grace_minutes: int) -> DataFrame:
    """Find holdings whose playtime grew between two plays by more than the elapsed time plus ``grace_minutes``."""
    elapsed = F.floor((F.col("played_at") - F.col("played_before")) / 60)
    excess = F.col("minutes") - F.col("minutes_before") - elapsed
    violations = get_consecutive_readings(playtime).filter(
        (F.col("played_before") > 0) & (excess > grace_minutes)
    )
    return violations.groupBy(*HOLDING_KEY).agg(
        F.count("*").alias("jumps"),
        F.sum(excess).alias("excess_minutes"),
        F.timestamp_seconds(F.min("played_at")).alias("first_jump_at"),
    )


def validate_bronze_playtime(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split bronze playtime into clean and quarantine tables.

    Casting silently turns invalid values into nulls, so invalid rows are quarantined with their first failed check.
    Returns row and account counts per ingest date and ``verdict``.
    """
    validated = Dataset(spark, data_dir).playtime.withColumn(
        "verdict", playtime_validation_result()
    )
    is_valid = F.col("verdict") == OK
    lake = Lakehouse.at(spark, out_dir)
    lake.publish(
        lake.write(
            {
                CLEAN: validated.filter(is_valid).drop("verdict"),
                QUARANTINE: validated.filter(~is_valid),
            }
        )
    )
    return count_validation_results(
        lake.read(CLEAN)
        .withColumn("verdict", F.lit(OK))
        .unionByName(lake.read(QUARANTINE))
    )


def impossible_playtime(
    spark: SparkSession, data_dir: str, grace_minutes: int = 5
) -> DataFrame:
    """Find playtime counters that grew faster than wall-clock time, which row-level checks cannot detect.

    Returns one row per affected holding, with its violation count, total excess minutes and first violation time.
    """
    return find_impossible_increases(Dataset(spark, data_dir).playtime, grace_minutes)
