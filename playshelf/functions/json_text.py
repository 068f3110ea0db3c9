"""Strict JSON parsing: input that is truncated, has trailing content or uses non-standard quoting yields null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from playshelf.functions.scalars import ColumnOrName, as_column, bind

RECORD_TYPE = "map<string,string>"
END_SENTINEL = "end_of_enclosed_text"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parsers preserve a number's value but not its formatting: 1.50, 1e3 and -0 do not round-trip.
LOSSY_NUMBER_HINT_PATTERN = r"\d(?:[.eE]|\d{18}|(?<=-0))"
_LOSSLESS_TEXT_PATTERN = (
    r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE]))*+'
)
NEXT_LOSSY_NUMBER_PATTERN = rf"\G({_LOSSLESS_TEXT_PATTERN})(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,\]}}])"
NUMBER_MARKER = "number_as_written:"


def _wrap_with_sentinel(text: ColumnOrName) -> Column:
    """Wrap the text in an array with a trailing sentinel to force a full parse, as Spark stops after the first value."""
    return F.concat(F.lit("["), as_column(text), F.lit(f',[{{"{END_SENTINEL}":""}}]]'))


def _value_before_sentinel(
    values: Column, get_sentinel: Callable[[Column], Column]
) -> Column:
    return bind(
        values,
        lambda pair: F.when(
            (F.size(pair) == 2) & get_sentinel(F.get(pair, 1)).isNotNull(), pair[0]
        ),
    )


def quote_numbers(text: ColumnOrName, marker: str = "") -> Column:
    """Quote the JSON numbers that a parser would reformat, preserving their original text."""
    text = as_column(text)
    return F.when(
        text.rlike(LOSSY_NUMBER_HINT_PATTERN),
        F.regexp_replace(text, NEXT_LOSSY_NUMBER_PATTERN, f'$1"{marker}$2"'),
    ).otherwise(text)


def _unquote_marked_numbers(text: Column) -> Column:
    return F.when(
        text.contains(NUMBER_MARKER),
        F.regexp_replace(text, f'"{NUMBER_MARKER}([^"]*)"', "$1"),
    ).otherwise(text)


def extract_json(text: ColumnOrName, selector: Callable[[Column], Column]) -> Column:
    """Apply ``selector`` to the parsed text and serialize the result as JSON, preserving number formatting."""
    selected_json = F.to_json(selector(parse(quote_numbers(text, NUMBER_MARKER))))
    return bind(selected_json, _unquote_marked_numbers)


def parse(text: ColumnOrName) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value."""
    values = elements(F.try_parse_json(_wrap_with_sentinel(text)))
    return _value_before_sentinel(
        values, lambda last: F.try_variant_get(last, f"$[0].{END_SENTINEL}", "string")
    )


def parse_object(text: ColumnOrName) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON object."""
    return object_or_null(parse(text))


def object_or_null(value: Column) -> Column:
    """Return the variant if it is an object, otherwise null."""
    return bind(
        value, lambda variant: F.when(object_fields(variant).isNotNull(), variant)
    )


def non_empty_array_or_null(value: Column) -> Column:
    """Return the variant if it is a non-empty array, otherwise null."""
    return bind(
        value,
        lambda variant: F.when(
            F.try_variant_get(variant, "$[0]", "variant").isNotNull(), variant
        ),
    )


def elements(value: ColumnOrName) -> Column:
    """Return the elements of a variant array, or null for any other value."""
    return as_column(value).try_cast("array<variant>")


def object_fields(value: ColumnOrName) -> Column:
    """Return the fields of a variant object as a map, or null for any other value."""
    return as_column(value).try_cast("map<string,variant>")


def get_field(value: ColumnOrName, name: ColumnOrName) -> Column:
    """Look up a field of a variant object, using the ``name`` column as the key."""
    return F.try_element_at(object_fields(value), name)


def sole_member(value: ColumnOrName) -> Column:
    """Unwrap an object with exactly one field, regardless of its key. Return null for any other value."""
    return bind(
        F.map_values(object_fields(value)),
        lambda values: F.when(F.size(values) == 1, values[0]),
    )


def value_at(value: ColumnOrName, path: str) -> Column:
    """Return the variant at a dotted path."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def text_at(value: ColumnOrName, path: str) -> Column:
    """Return the value at a dotted path as an unquoted string, or null if it is missing or JSON null."""
    return F.try_variant_get(value, f"$.{path}", "string")


def is_true_at(value: ColumnOrName, path: str) -> Column:
    """Check whether the value at a dotted path is the JSON boolean ``true`` (not a string). Never returns null."""
    return F.to_json(value_at(value, path)).eqNullSafe("true")


def _as_records(values: Column) -> Column:
    return F.transform(values, lambda value: value.try_cast(RECORD_TYPE))


def _parse_array_records(text: Column) -> Column:
    """Try ``from_json``, which is about twice as fast, and fall back to variant parsing for non-object elements."""
    values = F.from_json(
        _wrap_with_sentinel(text), f"array<array<{RECORD_TYPE}>>", STRICT_JSON_OPTIONS
    )
    fast_path_records = _value_before_sentinel(
        values, lambda last: F.get(last, 0)[END_SENTINEL]
    )
    return F.coalesce(fast_path_records, _as_records(elements(parse(text))))


def array_records(text: ColumnOrName) -> Column:
    """Parse a JSON array into an array of string maps, or return null if the text is not a JSON array.

    Numbers keep their original formatting. Non-object elements become nulls, which preserves element positions
    and the array length.
    """
    return bind(quote_numbers(text), _parse_array_records)


def array_or_object_records(text: ColumnOrName) -> Column:
    """Parse records like :func:`array_records`, also accepting an object whose values are the records."""
    return bind(
        quote_numbers(text),
        lambda quoted: F.coalesce(
            _parse_array_records(quoted),
            _as_records(F.map_values(object_fields(parse(quoted)))),
        ),
    )
