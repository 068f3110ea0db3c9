"""Corpus pipeline: language filtering, near-deduplication, benchmark decontamination, source mixing and tokenization.

Each stage is materialized as Parquet in shared storage, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from playshelf.llm.corpus import CURRICULUM, held_out, table, write_and_checksum_tokens
from playshelf.llm.curriculum import mix_sources, assign_schedules_round_robin
from playshelf.llm.decontamination import drop_contaminated
from playshelf.llm.documents import word_count
from playshelf.llm.language import drop_unidentified, train_language_model
from playshelf.llm.simhash import drop_near_duplicates
from playshelf.session import configure
from playshelf.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a labelled language with at least 50% probability, dropping null and empty ones.

    If there are no labelled documents to train on, all documents are kept.
    """
    configure(spark)
    return drop_unidentified(docs, train_language_model(docs.filter(~held_out())))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near or exact duplicates."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose word overlap with the benchmark table reaches 5%. Documents with no words are kept."""
    return drop_contaminated(
        docs, table(spark, sf_dir, "benchmark"), window_words=13, percent=5
    )


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, in training order.

    Documents with no words are dropped, and a null source is treated as a separate source.
    """
    configure(spark)
    return mix_sources(
        docs,
        assign_schedules_round_robin(docs, CURRICULUM),
        word_count("text"),
        budget=1.0,
        max_epochs=3,
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token shards in stored order, and return per-row metadata read back from the shards."""
    configure(spark)
    return write_and_checksum_tokens(docs, order=None)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_by_curriculum),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. Empty input produces an empty result."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
