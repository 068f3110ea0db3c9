"""Parse strings into typed values. Malformed input yields null instead of failing the job."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,10} *\z"
SIZE_PATTERN = r"(?i)([0-9]+(?:\.[0-9]+)?) *([MG])B"
MB_PER_GB = 1024

# An integer pair is packed into a decimal using PAIR_BASE, or into a bigint if the second value fits in PAIR_BITS.
PAIR_BASE = 10**11
PAIR_BITS = 29


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once per row however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def integer(text: ColumnOrName) -> Column:
    """Parse one to ten ASCII digits, with an optional sign and surrounding spaces, as a bigint.

    The length limit prevents epoch milliseconds from being accepted as epoch seconds.
    """
    text = as_column(text)
    number = text.try_cast("bigint")
    # Fast path: nearly all numbers are in canonical form, which is several times cheaper to check than the regex.
    is_canonical = (F.octet_length(text) <= 10) & (number.cast("string") == text)
    return F.when(is_canonical | text.rlike(INTEGER_PATTERN), number)


def pair_sort_key(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Pack two integers of up to eleven digits into one numeric sort key. ``second`` must be non-negative."""
    return as_column(first).cast("decimal(11,0)") * PAIR_BASE + as_column(second)


def latest_value(timestamp: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate to the ``value`` at the latest ``timestamp`` (up to ten digits), breaking ties by the largest value.

    Rows with a null in either column are ignored, and values must be non-negative. Taking the max of a struct would
    force a sort of all rows, so each pair is packed into a bigint where it fits, or a slower decimal otherwise.
    """
    timestamp = as_column(timestamp)
    value = as_column(value)
    fits_bigint = value < 2**PAIR_BITS
    max_bigint_key = F.max(F.when(fits_bigint, timestamp * 2**PAIR_BITS + value))
    max_decimal_key = F.max(F.when(~fits_bigint, pair_sort_key(timestamp, value)))
    bigint_value = max_bigint_key.bitwiseAND(2**PAIR_BITS - 1)
    max_key = F.greatest(
        pair_sort_key(F.shiftright(max_bigint_key, PAIR_BITS), bigint_value),
        max_decimal_key,
    )
    return F.when(max_decimal_key.isNull(), bigint_value).otherwise(
        F.pmod(max_key, PAIR_BASE).cast("bigint")
    )


def boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. Unlike a cast, this does not accept ``yes`` or ``1``."""
    text = as_column(text)
    return F.when(text.rlike(r"(?i)\Atrue\z"), True).when(
        text.rlike(r"(?i)\Afalse\z"), False
    )


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def megabytes(text: ColumnOrName) -> Column:
    """Extract the first MB or GB size from free text and convert it to MB."""
    amount = F.regexp_extract(text, SIZE_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(text, SIZE_PATTERN, 2)
    return amount * F.when(unit.isin("G", "g"), MB_PER_GB).otherwise(1)


def hundredths(value: ColumnOrName) -> Column:
    """Convert a number with two decimal places to integer hundredths, so that sums are exact."""
    return F.rint(as_column(value) * 100).cast("bigint")


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute ``100 * part / total`` for positive integers, rounding the exact result half up to two decimal places."""
    part, total = as_column(part), as_column(total)
    return F.when(
        total != 0, F.call_function("div", part * 20_000 + total, total * 2) / 100
    )
