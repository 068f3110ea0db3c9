"""Impact of an operating system change or hardware upgrade on each account's game library."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.functions.scalars import boolean
from playshelf.operators.joins import join_lookup
from playshelf.plans.entities import current_documents, holdings, get_owned_games
from playshelf.plans.spending.value import get_current_prices
from playshelf.plans.store import hardware
from playshelf.plans.store.requirements import load_documents_for_parsing, with_pc_sizes
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize

log = logging.getLogger(__name__)

OPERATING_SYSTEMS = ["windows", "mac", "linux"]


def compute_os_coverage(playtime: DataFrame, details: DataFrame) -> DataFrame:
    """Compute game support counts and the share of playtime in supported games, per account and operating system."""

    def build_coverage_struct(system: str) -> Column:
        supported_minutes = F.sum(F.when(F.col(system), F.col("minutes")).otherwise(0))
        return F.struct(
            F.lit(system).alias("system"),
            F.count_if(system).alias("supported_games"),
            F.count_if(~F.col(system)).alias("unsupported_games"),
            F.count_if(F.col(system).isNull()).alias("unknown_games"),
            F.try_divide(supported_minutes, F.sum("minutes")).alias("time_share"),
        )

    support_flags = [
        boolean(f"platforms.{system}").alias(system) for system in OPERATING_SYSTEMS
    ]
    owned_games = join_lookup(
        holdings(playtime),
        current_documents(details).select("appid", *support_flags),
        "appid",
    )
    account_coverage = owned_games.groupBy("account_id").agg(
        F.array(*map(build_coverage_struct, OPERATING_SYSTEMS)).alias("systems")
    )
    return account_coverage.select("account_id", F.inline("systems"))


def summarize_memory_upgrades(
    playtime: DataFrame, documents: DataFrame, prices: DataFrame, memory_mb: float
) -> DataFrame:
    """Compute the cumulative count and value of unlocked games per account and required size above ``memory_mb``."""
    requirements = materialize(
        with_pc_sizes(documents, "minimum").select("appid", "minimum_memory")
    )
    blocked_games = requirements.filter(F.col("minimum_memory") > memory_mb).join(
        prices, "appid"
    )
    totals_by_size = (
        join_lookup(get_owned_games(playtime), blocked_games, "appid", "inner")
        .groupBy("account_id", F.col("minimum_memory").alias("memory_mb"))
        .agg(F.count("*").alias("games"), F.sum("price_brl").alias("price_brl"))
    )
    # Each account has only one row per memory size here, so a plain window is safe from skew.
    cumulative_window = Window.partitionBy("account_id").orderBy("memory_mb")
    return totals_by_size.select(
        "account_id",
        "memory_mb",
        F.sum("games").over(cumulative_window).alias("unlocked_games"),
        F.sum("price_brl").over(cumulative_window).cast("double").alias("unlocked_brl"),
    )


def summarize_cpu_gpu_upgrades(
    playtime: DataFrame,
    required_scores: DataFrame,
    prices: DataFrame,
    cpu_score: float | None,
    gpu_score: float | None,
) -> DataFrame:
    """Summarize the owned games needing exactly each ``upgrade``, per account, with the scores to run them all."""
    needs_cpu = F.col("cpu_needed") > cpu_score
    needs_gpu = F.col("gpu_needed") > gpu_score
    upgrade = (
        F.when(needs_cpu & needs_gpu, "both")
        .when(needs_cpu, "processor")
        .when(needs_gpu, "graphics")
    )
    blocked_games = (
        required_scores.withColumn("upgrade", upgrade)
        .dropna(subset="upgrade")
        .join(prices, "appid")
    )
    return (
        join_lookup(get_owned_games(playtime), blocked_games, "appid", "inner")
        .groupBy("account_id", "upgrade")
        .agg(
            F.count("*").alias("unlocked_games"),
            F.sum("price_brl").cast("double").alias("unlocked_brl"),
            F.max(F.when(needs_cpu, F.col("cpu_needed"))).alias("processor_score"),
            F.max(F.when(needs_gpu, F.col("gpu_needed"))).alias("graphics_score"),
        )
    )


def library_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each account's library is supported on each operating system.

    Returns three rows per account (``windows``, ``mac`` and ``linux``) with the number of games whose store page
    lists the system as supported, unsupported or unspecified, and the share of playtime spent in supported games.
    """
    dataset = Dataset(spark, data_dir)
    return compute_os_coverage(dataset.playtime, dataset.details)


def memory_upgrade_gains(
    spark: SparkSession, data_dir: str, memory_mb: float = 8192
) -> DataFrame:
    """Measure the benefit of a memory upgrade by the owned games it would unlock.

    Returns one row per account and memory size above ``memory_mb`` that one of its games requires, with the
    cumulative count and total price of the games unlocked at that size.
    """
    dataset = Dataset(spark, data_dir)
    prices = get_current_prices(dataset.details, dataset.rate_quotes)
    return summarize_memory_upgrades(
        dataset.playtime, load_documents_for_parsing(dataset), prices, memory_mb
    )


def part_upgrade_gains(
    spark: SparkSession,
    data_dir: str,
    processor: str = hardware.DEFAULT_PROCESSOR,
    graphics: str = hardware.DEFAULT_GRAPHICS,
    tier: str = "minimum",
) -> DataFrame:
    """Compare the benefit of CPU and GPU upgrades for each account's library.

    Returns one row per account and ``upgrade`` (``processor``, ``graphics`` or ``both``) with the count and total
    price of the owned games that need exactly that upgrade, and the target benchmark scores. A component with no
    score, whether required or owned, never blocks a game.
    """
    dataset = Dataset(spark, data_dir)
    scores = materialize(hardware.compute_benchmark_scores(dataset.hardware_scores))
    owned_scores = [
        hardware.get_owned_component_score(scores, kind, name)
        for kind, name in zip(hardware.COMPONENT_TYPES, (processor, graphics))
    ]
    if None in owned_scores:
        log.warning(
            "%s has no usable speed score, and holds no game back",
            (processor, graphics)[owned_scores.index(None)],
        )
    requirements = hardware.extract_requirement_lines(
        load_documents_for_parsing(dataset)
    ).filter(F.col("tier") == tier)
    prices = get_current_prices(dataset.details, dataset.rate_quotes)
    return summarize_cpu_gpu_upgrades(
        dataset.playtime,
        hardware.compute_required_scores(requirements, scores),
        prices,
        *owned_scores,
    )
