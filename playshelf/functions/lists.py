"""Column expressions for the list fields of a store document."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playshelf.functions.scalars import ColumnOrName, integer


def first_trimmed_element(strings: ColumnOrName) -> Column:
    """Return the trimmed first element of a string array, or null if there is none."""
    return F.trim(F.get(strings, 0))


def distinct_integers(strings: ColumnOrName) -> Column:
    """Parse a string array into distinct integers, dropping invalid values."""
    return F.array_distinct(F.array_compact(F.transform(strings, integer)))


def normalize_labels(labels: ColumnOrName) -> Column:
    """Parse the ids as integers and trim the descriptions in a genre or category array, preserving order."""
    return F.transform(
        labels,
        lambda label: F.struct(
            integer(label["id"]).alias("id"),
            F.trim(label["description"]).alias("description"),
        ),
    )


def text_lines(text: ColumnOrName) -> Column:
    """Split text into trimmed, non-empty lines. Null input yields an empty array."""
    lines = F.split(F.coalesce(text, F.lit("")), r"[\r\n]")
    return F.array_remove(F.transform(lines, lambda line: F.trim(line)), "")


def split_language_list(supported_languages: ColumnOrName) -> Column:
    """Split the language list into items, dropping the footnote. An asterisk in an item marks full audio support."""
    language_list = F.substring_index(supported_languages, "<br>", 1)
    return F.split(F.regexp_replace(language_list, "</?strong>", ""), ",")


def language_name(item: Column) -> Column:
    """Extract the language name from a list item by removing asterisks and surrounding spaces."""
    return F.trim(F.replace(item, F.lit("*")))


def languages(supported_languages: ColumnOrName) -> Column:
    """Return the distinct language names in order of first appearance."""
    return F.array_distinct(
        F.transform(split_language_list(supported_languages), language_name)
    )
