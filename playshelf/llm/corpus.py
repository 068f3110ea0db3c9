"""Corpus table access and settings for generating training data."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.scalars import ColumnOrName
from playshelf.llm.token_shards import read_token_shards, write_token_shards
from playshelf.session import configure
from playshelf.sources.folders import Folder
from playshelf.sources.scratch import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Source weights at the start, middle and end of training, with means of 5, 2 and 1.
# Weight gradually shifts from the highest-weighted sources to the others.
CURRICULUM = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))
NUM_FOLDS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``pages`` or ``embeddings``."""
    return configure(spark).read.parquet(
        (Folder(spark, data_dir) / f"{name}.parquet").path
    )


def held_out() -> Column:
    """Check whether a document is in the holdout fold, which is excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def write_and_checksum_tokens(
    documents: DataFrame,
    order: Sequence[ColumnOrName] | None,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards, then read them back to return each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = resolve_output_folder(documents.sparkSession, out_dir)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_shards(
        documents, folder, tokenizer_path, END_OF_DOCUMENT_ID, order=order, by_word=True
    )
    n_tokens = (F.length("ids") / 4).cast("bigint").alias("n_tokens")
    return read_token_shards(folder).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )
