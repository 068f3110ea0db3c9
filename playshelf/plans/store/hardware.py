"""Check a CPU and GPU against free-text system requirements.

Components are compared by published benchmark scores, which are comparable across vendors. If a score is missing,
the comparison falls back to names. A name is parsed into a family and model numbers: ``Quorix® Q9-600`` is family
``quorix q``, model ``[9, 600]``. Within a family, a component counts as faster only if none of its numbers is lower.
Different families are not comparable unless the caller provides an equivalent: ``Quorix Q7-500 or Halden H5``.

If a page's labels are localized or missing, the full text is searched for component names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.markup import extract_labelled_value, html_to_lines
from playshelf.functions.scalars import ColumnOrName, bind, empty_to_null, megabytes
from playshelf.operators.joins import join_lookup
from playshelf.plans.store.requirements import (
    TIERS,
    load_documents_for_parsing,
    verdict,
)
from playshelf.sources.dataset import Dataset
from playshelf.sources.scratch import materialize

DEFAULT_PROCESSOR = "Quorix Q7-500"
DEFAULT_GRAPHICS = "Lumora LX 750, 8 GB"

COMPONENT_TYPES = ["cpu", "gpu"]
PROCESSOR_LABELS = "Processor|CPU"
GRAPHICS_LABELS = "Graphics|Video Card|Display|GPU"

ALTERNATIVE_SEPARATOR_PATTERN = r"[,;/|]|\bor\b"
# Text to strip from names: trademark symbols, parenthesized notes, sizes, clock speeds, bit widths and core counts.
NOISE_PATTERN = (
    r"[®™©]|\([^)]*\)|[0-9]+(?:\.[0-9]+)?[ -]*(?:[mg]b|[mg]hz|bits?|cores?)\b"
)
NAME_TOKEN_PATTERN = r"\p{L}+|[0-9]+"
FAMILY_PATTERN = r"\A[^0-9]*"
# A comma ends a statement unless it is followed only by a size, which is the preceding GPU's video memory.
STATEMENT_END_PATTERN = r"(?i)[\n:;]|,(?! *[0-9.]+ *[mg]b(?: vram)? *(?:[,;\n]|\z))"


def normalize_component_names(text: ColumnOrName) -> Column:
    """Split text into statements and normalize case, whitespace and symbols so that component names match."""
    statements = F.split(
        F.regexp_replace(F.lower(text), NOISE_PATTERN, " "),
        rf"[\n:]|{ALTERNATIVE_SEPARATOR_PATTERN}",
    )
    return F.transform(
        statements,
        lambda name: F.array_join(
            F.regexp_extract_all(name, F.lit(NAME_TOKEN_PATTERN), 0), " "
        ),
    )


def compute_benchmark_scores(benchmarks: DataFrame) -> DataFrame:
    """Average the valid benchmark scores for each normalized component ``name`` into ``cpu`` and ``gpu`` columns."""
    valid_benchmarks = (
        benchmarks.filter("score > 0")
        .withColumn("name", normalize_component_names("name")[0])
        .filter("name != ''")
    )
    mean_scores = [
        F.avg(F.when(F.col("kind") == kind, F.col("score"))).alias(kind)
        for kind in COMPONENT_TYPES
    ]
    return valid_benchmarks.groupBy("name").agg(*mean_scores)


def parse_components(text: ColumnOrName) -> Column:
    """Parse the alternative components listed in text into structs of ``family`` tokens and ``model`` numbers."""

    def parse_name(name: Column) -> Column:
        family_tokens = F.regexp_extract_all(
            F.regexp_extract(name, FAMILY_PATTERN, 0), F.lit(r"\p{L}+"), 0
        )
        model_numbers = F.regexp_extract_all(name, F.lit("[0-9]+"), 0).try_cast(
            "array<bigint>"
        )
        return F.struct(family_tokens.alias("family"), model_numbers.alias("model"))

    components = F.transform(
        F.split(
            F.regexp_replace(F.lower(text), NOISE_PATTERN, " "),
            ALTERNATIVE_SEPARATOR_PATTERN,
        ),
        parse_name,
    )
    return F.filter(
        components,
        lambda component: (F.size(component["family"]) > 0)
        & (F.size(component["model"]) > 0),
    )


def _is_same_family(left: Column, right: Column) -> Column:
    """Check whether two families match. Vendor names are often omitted, so ``lx`` matches ``lumora lx``."""
    shared_token_count = F.size(F.array_intersect(left, right))
    return (F.try_element_at(left, F.lit(-1)) == F.try_element_at(right, F.lit(-1))) & (
        shared_token_count
        == F.least(F.size(F.array_distinct(left)), F.size(F.array_distinct(right)))
    )


def _compare_components(owned: str, required: ColumnOrName) -> Column:
    """Check whether the owned model meets the required one for each same-family pair; null if the numbers conflict."""
    owned_components = parse_components(F.lit(owned))

    def meets_model(component: Column, requirement: Column) -> Column:
        differences = F.zip_with(
            component["model"], requirement["model"], lambda left, right: left - right
        )
        return F.when(F.array_min(differences) >= 0, True).when(
            F.array_max(differences) <= 0, False
        )

    def compare_within_family(requirement: Column) -> Column:
        same_family = F.filter(
            owned_components,
            lambda component: _is_same_family(
                component["family"], requirement["family"]
            ),
        )
        return F.transform(
            same_family, lambda component: meets_model(component, requirement)
        )

    return F.flatten(F.transform(parse_components(required), compare_within_family))


def meets_requirement(owned: str, required: ColumnOrName) -> Column:
    """Check by name whether the owned component meets any required alternative; null if the names are inconclusive."""
    return F.array_max(_compare_components(owned, required))


def _has_video_memory(owned: str, required: ColumnOrName) -> Column:
    return F.coalesce(megabytes(F.lit(owned)) >= megabytes(required), F.lit(True))


def meets_gpu_requirement(owned: str, required: ColumnOrName) -> Column:
    """Apply :func:`meets_requirement` and also check video memory when both sides specify it."""
    return meets_requirement(owned, required) & _has_video_memory(owned, required)


def extract_required_component(lines: ColumnOrName, label: str, owned: str) -> Column:
    """Extract the requirement under ``label``, falling back to statements that mention the owned component's family."""
    statements = F.transform(
        F.split(lines, STATEMENT_END_PATTERN), lambda statement: F.trim(statement)
    )
    family_matches = F.array_join(
        F.filter(
            statements,
            lambda statement: F.size(_compare_components(owned, statement)) > 0,
        ),
        ", ",
    )
    return F.coalesce(
        empty_to_null(extract_labelled_value(lines, label)),
        bind(family_matches, empty_to_null),
    )


def _fit_reason(
    requirement_col: str, fits_by_score: Column, is_sufficient: Column
) -> Column:
    return (
        F.when(fits_by_score == is_sufficient, "scores")
        .when(is_sufficient.isNotNull(), "model_numbers")
        .when(F.col(requirement_col).isNull(), "not_stated")
        .otherwise("not_comparable")
    )


def extract_requirement_lines(documents: DataFrame) -> DataFrame:
    """Extract the PC requirements for each game and ``tier`` as plain-text ``lines``."""
    tier_structs = [
        F.struct(
            F.lit(tier).alias("tier"),
            html_to_lines(f"pc_requirements.{tier}").alias("lines"),
        )
        for tier in TIERS
    ]
    return documents.select("appid", F.inline(F.array(*tier_structs)))


def compute_required_scores(requirements: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute ``cpu_needed`` and ``gpu_needed`` per game and tier: the minimum score, as any alternative suffices."""
    statements = requirements.select(
        "appid", "tier", F.explode(normalize_component_names("lines")).alias("name")
    )
    matched_components = join_lookup(statements, scores, "name", "inner")
    return matched_components.groupBy("appid", "tier").agg(
        *[F.min(kind).alias(f"{kind}_needed") for kind in COMPONENT_TYPES]
    )


def get_owned_component_score(scores: DataFrame, kind: str, owned: str) -> float | None:
    """Return the highest score among the owned component and its listed equivalents, or None if none has a score."""
    return (
        scores.filter(
            F.array_contains(normalize_component_names(F.lit(owned)), F.col("name"))
        )
        .agg(F.max(kind))
        .first()[0]
    )


def check_hardware_fit(
    documents: DataFrame, benchmarks: DataFrame, processor: str, graphics: str
) -> DataFrame:
    """Return the requirements, the CPU, GPU and combined verdicts, and the reasons for each game and tier."""
    requirements = extract_requirement_lines(documents).withColumns(
        {
            "processor": extract_required_component(
                "lines", PROCESSOR_LABELS, processor
            ),
            "graphics": extract_required_component("lines", GRAPHICS_LABELS, graphics),
        }
    )
    name_checks = {
        "cpu_by_name": meets_requirement(processor, "processor"),
        "gpu_by_name": meets_gpu_requirement(graphics, "graphics"),
    }
    requirements = materialize(requirements.withColumns(name_checks))
    scores = materialize(compute_benchmark_scores(benchmarks))

    cpu_fits_by_score = F.col("cpu_needed") <= F.lit(
        get_owned_component_score(scores, "cpu", processor)
    )
    gpu_fits_by_score = F.col("gpu_needed") <= F.lit(
        get_owned_component_score(scores, "gpu", graphics)
    )
    has_enough_vram = _has_video_memory(graphics, "graphics")
    cpu_fits = F.coalesce(cpu_fits_by_score, "cpu_by_name")
    gpu_fits = F.coalesce(gpu_fits_by_score & has_enough_vram, "gpu_by_name")
    return requirements.join(
        compute_required_scores(requirements, scores), ["appid", "tier"], "left"
    ).select(
        "appid",
        "tier",
        "processor",
        "graphics",
        verdict(cpu_fits).alias("processor_fit"),
        verdict(gpu_fits).alias("graphics_fit"),
        verdict(cpu_fits & gpu_fits).alias("fit"),
        _fit_reason("processor", cpu_fits_by_score, cpu_fits).alias("processor_reason"),
        F.when(has_enough_vram, _fit_reason("graphics", gpu_fits_by_score, gpu_fits))
        .otherwise("video_memory")
        .alias("graphics_reason"),
    )


def games_fit_cpu_gpu(
    spark: SparkSession,
    data_dir: str,
    processor: str = DEFAULT_PROCESSOR,
    graphics: str = DEFAULT_GRAPHICS,
) -> DataFrame:
    """Check each game's CPU and GPU requirements against a PC.

    Specify each component as it appears on store pages, with any equivalents separated by ``or``. Returns one row per
    game and tier with its requirements and a verdict (``fits``, ``too_heavy`` or ``unknown``) for the CPU, the GPU
    and both. Each component's reason is ``scores``, ``model_numbers``, ``video_memory``, ``not_stated`` or
    ``not_comparable``.
    """
    dataset = Dataset(spark, data_dir)
    return check_hardware_fit(
        load_documents_for_parsing(dataset),
        dataset.hardware_scores,
        processor,
        graphics,
    )
