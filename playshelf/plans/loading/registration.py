"""Register the bronze folders as external tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playshelf.sources import schemas
from playshelf.sources.dataset import Dataset
from playshelf.sources.folders import Folder
from playshelf.sources.lakehouse import Lakehouse, Table

PLAYTIME = Table(
    "bronze", "playtime", "Playtime counters as they were ingested, all as text"
)
DETAILS = Table(
    "bronze",
    "details",
    "Every ingested version of the store documents, with text leaves",
)


def register_bronze(
    lake: Lakehouse, playtime_folder: Folder, details_folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Register both bronze folders as tables with fixed schemas and read them by name. Data files are untouched."""
    return (
        lake.declare(PLAYTIME, schemas.REGISTERED_PLAYTIME_SCHEMA, playtime_folder),
        lake.declare(DETAILS, schemas.REGISTERED_DETAILS_SCHEMA, details_folder),
    )


def count_populated_fields(table_name: str, df: DataFrame) -> DataFrame:
    """Count the non-null values of every column in a single pass. Struct columns are counted per field."""
    column_names = []
    for field in df.schema:
        is_struct = isinstance(field.dataType, StructType)
        column_names += (
            [f"{field.name}.{subfield}" for subfield in field.dataType.names]
            if is_struct
            else [field.name]
        )
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, column_names)).alias("filled"),
    )
    exploded_counts = F.explode(F.map_from_arrays(F.lit(column_names), "filled")).alias(
        "column_name", "filled_count"
    )
    return counts.select(
        F.lit(table_name).alias("table_name"), "row_count", exploded_counts
    ).select("table_name", "column_name", "row_count", "filled_count")


def register_bronze_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the bronze folders as external tables with fixed schemas.

    The fixed schemas protect the marts from schema drift, and data files are untouched. Returns the non-null count
    for each table and declared column, which shows when a source has stopped sending a field.
    """
    data = Dataset(spark, data_dir)
    lake = Lakehouse.at(spark, out_dir)
    playtime, details = register_bronze(
        lake, data.location("bronze_playtime"), data.location("bronze_details")
    )
    return count_populated_fields(PLAYTIME.name, playtime).unionByName(
        count_populated_fields(DETAILS.name, details)
    )
