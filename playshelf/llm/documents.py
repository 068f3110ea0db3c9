"""Shared helpers for document operators: tokenization, and row keys that identify a row after a shuffle."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.functions.scalars import ColumnOrName

ASCII_WHITESPACE = " \t\n\v\f\r"

ROW_KEY_COLUMNS = ["doc", "variant"]
MAX_DOC_ID = 2**63 - 1


def lower_words(text: ColumnOrName, separators: str = ASCII_WHITESPACE) -> Column:
    """Lowercase A-Z and split the text into words on any of ``separators``. Null text returns an empty array."""
    normalized = F.translate(
        text, ascii_uppercase + separators, ascii_lowercase + " " * len(separators)
    )
    return F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Null text returns 0."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("bigint")


def identity() -> list[Column]:
    """Build the non-null, sortable row key (``ROW_KEY_COLUMNS``) from ``doc_id`` and ``text``.

    Null ids sort last. Rows with the same id are distinguished by a hash of their text, whose lowest bit flags a null
    id.
    """
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID)).alias("doc"),
        F.shiftleft(F.hash("text"), 1)
        .bitwiseOR(F.col("doc_id").isNull().cast("int"))
        .alias("variant"),
    ]


def doc_id_from_row_key() -> Column:
    """Recover the original ``doc_id`` from ``ROW_KEY_COLUMNS``."""
    return F.when(F.col("variant").bitwiseAND(1) == 0, F.col("doc")).alias("doc_id")


def packed(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``columns`` and pack the full input row into a ``row`` struct to avoid column name collisions."""
    return df.select(*columns, F.struct("*").alias("row"))


def restore_input_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``added_columns``, which replace input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in input_columns], *added_columns
    )
