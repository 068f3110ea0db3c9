"""Parse system requirements from the HTML lists in store documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions import json_text
from playshelf.functions.markup import extract_labelled_value, html_to_lines
from playshelf.functions.scalars import megabytes
from playshelf.functions.times import store_date
from playshelf.operators.totals import median_from_histogram
from playshelf.plans.entities import current_documents
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.scratch import materialize

# Maps each output column to its label in the store's HTML.
REQUIREMENT_LABELS = {
    "os": "OS",
    "processor": "Processor",
    "memory": "Memory",
    "graphics": "Graphics",
    "storage": "Storage",
}
TIERS = ["minimum", "recommended"]


def with_requirement_fields(
    df: DataFrame, markup_col: str, labels: dict[str, str] = REQUIREMENT_LABELS
) -> DataFrame:
    """Add one column per label, parsed from the HTML in ``markup_col``. All are null if the HTML is null or empty."""
    with_lines = df.withColumn(
        "_lines", F.when(F.col(markup_col) != "", html_to_lines(markup_col))
    )
    return with_lines.withColumns(
        {
            name: extract_labelled_value("_lines", label)
            for name, label in labels.items()
        }
    ).drop("_lines")


def extract_platform_requirements(documents: DataFrame) -> DataFrame:
    """Extract the fields for each game, platform and tier with requirements. Mac and Linux inputs are JSON strings."""
    parsed = documents.select(
        "appid",
        "pc_requirements",
        json_text.parse("mac_requirements").alias("mac"),
        json_text.parse("linux_requirements").alias("linux"),
    )
    tier_structs = [
        F.struct(
            F.lit(platform).alias("platform"),
            F.lit(tier).alias("tier"),
            markup.alias("markup"),
        )
        for tier in TIERS
        for platform, markup in {
            "pc": F.col("pc_requirements")[tier],
            "mac": json_text.text_at("mac", tier),
            "linux": json_text.text_at("linux", tier),
        }.items()
    ]
    requirements = parsed.select("appid", F.inline(F.array(*tier_structs))).filter(
        F.col("markup") != ""
    )
    return with_requirement_fields(requirements, "markup").drop("markup")


def with_pc_sizes(documents: DataFrame, tier: str) -> DataFrame:
    """Add ``<tier>_memory`` and ``<tier>_storage`` columns with the tier's PC requirements in MB."""
    labels = {
        f"{tier}_{name}": REQUIREMENT_LABELS[name] for name in ("memory", "storage")
    }
    raw_sizes = with_requirement_fields(documents, f"pc_requirements.{tier}", labels)
    return raw_sizes.withColumns({name: megabytes(name) for name in labels})


def verdict(is_sufficient: Column) -> Column:
    """Map a nullable boolean to a fit label. When checks are combined with ``&``, false takes precedence over null."""
    return (
        F.when(is_sufficient, "fits")
        .when(~is_sufficient, "too_heavy")
        .otherwise("unknown")
    )


def check_size_fit(
    documents: DataFrame, memory_mb: float, storage_mb: float
) -> DataFrame:
    """Check whether the given memory and storage meet each game's requirements for each tier."""
    sizes = with_pc_sizes(with_pc_sizes(documents, "minimum"), "recommended")
    fits_by_tier = {
        tier: (F.col(f"{tier}_memory") <= memory_mb)
        & (F.col(f"{tier}_storage") <= storage_mb)
        for tier in TIERS
    }
    return sizes.select(
        "appid",
        F.col("minimum_memory").alias("memory_mb"),
        F.col("minimum_storage").alias("storage_mb"),
        *[
            verdict(is_sufficient).alias(f"{tier}_fit")
            for tier, is_sufficient in fits_by_tier.items()
        ],
    )


def compute_median_sizes_by_year(documents: DataFrame) -> DataFrame:
    """Compute the game count and the exact medians of minimum memory and storage for each release year."""
    games = with_pc_sizes(documents.filter(F.col("type") == "game"), "minimum")
    size_by_resource = F.create_map(
        F.lit("memory"), "minimum_memory", F.lit("storage"), "minimum_storage"
    )
    release_year = F.year(store_date("release_date.date")).alias("release_year")
    sizes = games.select(release_year, F.explode(size_by_resource).alias("need", "mb"))
    histogram = materialize(sizes.groupBy("release_year", "need", "mb").count())
    medians = median_from_histogram(
        histogram.dropna(subset="mb"), ["release_year", "need"], "mb"
    )
    is_memory = F.col("need") == "memory"
    return (
        histogram.unionByName(medians, allowMissingColumns=True)
        .groupBy("release_year")
        .agg(
            F.sum(F.when(is_memory, F.col("count"))).alias("games"),
            F.max(F.when(is_memory, F.col("median"))).alias("median_memory_mb"),
            F.max(F.when(~is_memory, F.col("median"))).alias("median_storage_mb"),
        )
    )


def load_documents_for_parsing(dataset: Dataset) -> DataFrame:
    """Load the current documents, repartitioned to parallelize HTML parsing."""
    return repartition_for_parsing(current_documents(dataset.details))


def requirement_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five system requirement fields from each game's HTML lists.

    Returns one row per game, platform (``pc``, ``mac``, ``linux``) and tier (``minimum``, ``recommended``) that has
    requirements. Each value is the rest of the line after its label, or empty if the label is missing.
    """
    return extract_platform_requirements(
        load_documents_for_parsing(Dataset(spark, data_dir))
    )


def games_fit_pc(
    spark: SparkSession,
    data_dir: str,
    memory_mb: float = 8192,
    storage_mb: float = 51200,
) -> DataFrame:
    """Check each game's memory and storage requirements against a PC.

    Returns one row per game with its minimum requirements in MB and a verdict for each tier: ``fits``, ``too_heavy``
    or, if the page has insufficient data, ``unknown``.
    """
    return check_size_fit(
        load_documents_for_parsing(Dataset(spark, data_dir)), memory_mb, storage_mb
    )


def requirements_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize memory and storage requirements by release year to help estimate a PC's useful life.

    Add-ons and demos are excluded. Returns one row per release year (null for unparseable dates) with the game count
    and the exact medians of the minimum requirements.
    """
    return compute_median_sizes_by_year(
        load_documents_for_parsing(Dataset(spark, data_dir))
    )
