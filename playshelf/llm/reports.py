"""Reports that run each operator on a full corpus table. Corpus-sized outputs are summarized as digests."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.llm.corpus import CURRICULUM, held_out, table, write_and_checksum_tokens
from playshelf.llm.curriculum import (
    plan_mix,
    assign_schedules_round_robin,
    training_order,
)
from playshelf.llm.decontamination import find_contamination
from playshelf.llm.documents import word_count
from playshelf.llm.inner_products import top_inner_products
from playshelf.llm.language import identify_languages, train_language_model
from playshelf.llm.secret_scan import SECRET_PATTERNS, find_secrets
from playshelf.llm.simhash import simhash_groups
from playshelf.llm.substring_dedup import remove_repeated_words
from playshelf.llm.suffix_dedup import remove_repeated_bytes
from playshelf.llm.warc import read_archives, write_archives
from playshelf.sources.scratch import materialize, resolve_output_folder


def _removed_count() -> Column:
    total = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return total.alias("n_removed")


def token_id_checksums(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids in ``doc_id`` order and report each document's location in the output files."""
    return write_and_checksum_tokens(
        table(spark, data_dir, "documents"), ["doc_id"], out_dir, tokenizer_dir
    )


def repeated_bytes(spark: SparkSession, data_dir: str, window: int = 200) -> DataFrame:
    """Report each document's byte count in long duplicate substrings, with a digest of the remaining bytes."""
    return remove_repeated_bytes(table(spark, data_dir, "documents"), window).select(
        "doc_id",
        "n_bytes",
        _removed_count(),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Report how many words the curriculum samples from each document, and the document's first training position.

    Rows with a duplicate or null ``doc_id`` are counted separately.
    """
    documents = table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(
        sizes,
        assign_schedules_round_robin(sizes, CURRICULUM),
        "size",
        budget=budget,
        max_epochs=max_epochs,
    )
    plan = materialize(plan.withColumn("entry", F.monotonically_increasing_id()))
    by_entry = materialize(training_order(plan)).groupBy("entry")
    entry_stats = by_entry.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    report = plan.join(entry_stats, "entry", "left").fillna({"taken": 0})
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = simhash_groups(
        table(spark, data_dir, "documents"), shingle_words, distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC archives with the current time as capture time, then read back each page's record."""
    folder = resolve_output_folder(spark, out_dir)
    now = datetime.now(timezone.utc)
    write_archives(
        table(spark, data_dir, "pages"),
        folder,
        now,
        min_revisit_bytes=min_revisit_bytes,
    )
    return read_archives(folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose id is a multiple of ``query_every``.

    Components are multiplied by ``scale`` and rounded down so that the scores are exact integers.
    """

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents that are not ``held_out``."""
    documents = table(spark, data_dir, "documents").withColumn("held_out", held_out())
    model = train_language_model(documents.filter("not held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per secret pattern, a digest of those matches, and all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 13, percent: float = 5
) -> DataFrame:
    """Report each document's word overlap with the benchmark, the matched items, and whether it is contaminated."""
    documents = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark, window_words, percent).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_words(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Report each document's word count in passages seen earlier in the corpus, with a digest of the remaining text."""
    deduplicated = remove_repeated_words(table(spark, data_dir, "documents"), window)
    return deduplicated.select(
        "doc_id", "n_words", _removed_count(), F.sha2("kept", 256).alias("kept_sha256")
    )
