"""Extract visible text and labelled fields from store HTML."""

import html
import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from playshelf.functions.scalars import ColumnOrName, bind

MARKUP_PATTERN = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])[^>]*>.*?</\1(?=[\s/>])[^>]*>|<[a-z/][^>]*>"
LINE_BREAK_PATTERN = r"(?i)</?(?:br|li|p)(?=[\s/>])[^>]*>"
# Single plain spaces need no replacement, and skipping them avoids most regex matches.
WHITESPACE_PATTERN = r"[\s\xA0]{2,}|[\t\n\x0B\f\r\xA0]"

# Map lookups are linear scans; sorting by character puts amp, lt, quot and nbsp near the front.
NAMED_ENTITY_MAP = dict(sorted(html5.items(), key=lambda entry: entry[1]))
# HTML allows some legacy entities, such as amp and copy, to omit the semicolon.
LEGACY_ENTITY_MAP = {
    name: character
    for name, character in NAMED_ENTITY_MAP.items()
    if not name.endswith(";")
}
# HTML interprets numeric entities 128 to 159 as Windows-1252.
WINDOWS_1252_CHARACTERS = "".join(
    html.unescape(f"&#{code_point};") for code_point in range(128, 160)
)

NUMERIC_ENTITY_PATTERN = r"\A#(?:[0-9]+|[xX][0-9a-fA-F]+);?"
NAMED_ENTITY_PATTERN = r"\A[A-Za-z0-9]+;"
LEGACY_ENTITY_PATTERN = (
    r"\A(?:" + "|".join(sorted(LEGACY_ENTITY_MAP, key=len, reverse=True)) + ")"
)


def _make_entity_decoder(entity_map: dict[str, str]) -> Callable[[Column], Column]:
    lookup = F.from_json(F.lit(json.dumps(entity_map)), "map<string,string>")
    return lambda name: F.try_element_at(lookup, name)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_replace(entity, r"\A#[xX]?0*|;", "")
    code_point = (
        F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    return bind(F.when(F.length(digits) <= 7, code_point), _decode_code_point)


def _decode_code_point(code_point: Column) -> Column:
    # Prepend a byte order mark for the decoder to consume, so that a literal U+FEFF is preserved.
    encoded = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return (
        F.when(
            code_point.between(128, 159),
            F.substring(F.lit(WINDOWS_1252_CHARACTERS), code_point - 127, 1),
        )
        .when(is_valid, F.decode(encoded, "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


def _decode_leading_entity(segment: Column) -> Column:
    def try_decode(pattern: str, decoder: Callable[[Column], Column]) -> Column:
        return bind(
            F.regexp_extract(segment, pattern, 0),
            lambda entity: F.when(
                entity != "",
                F.concat(decoder(entity), F.substr(segment, F.length(entity) + 1)),
            ),
        )

    return F.coalesce(
        try_decode(NAMED_ENTITY_PATTERN, _make_entity_decoder(NAMED_ENTITY_MAP)),
        try_decode(NUMERIC_ENTITY_PATTERN, _decode_numeric_entity),
        try_decode(LEGACY_ENTITY_PATTERN, _make_entity_decoder(LEGACY_ENTITY_MAP)),
        F.concat(F.lit("&"), segment),
    )


def decode_entities(text: ColumnOrName) -> Column:
    """Decode named and numeric HTML5 entities in a single pass: ``&amp;amp;`` becomes ``&amp;``."""
    segments = F.transform(
        F.split(text, "&"),
        lambda segment, index: F.when(index == 0, segment).otherwise(
            _decode_leading_entity(segment)
        ),
    )
    return F.array_join(segments, "")


def visible_text(markup: ColumnOrName) -> Column:
    """Strip tags, comments, scripts and styles, then decode entities and collapse whitespace."""
    decoded = decode_entities(F.regexp_replace(markup, MARKUP_PATTERN, " "))
    return F.trim(F.regexp_replace(decoded, WHITESPACE_PATTERN, " "))


def html_to_lines(markup: ColumnOrName) -> Column:
    """Extract visible text, converting ``br``, ``li`` and ``p`` tag boundaries to newlines."""
    return F.array_join(
        F.transform(
            F.array_remove(F.split(markup, LINE_BREAK_PATTERN), ""), visible_text
        ),
        "\n",
    )


def extract_labelled_value(lines: ColumnOrName, label_pattern: str) -> Column:
    """Return the rest of the line after the first ``label_pattern`` regex match and colon, or an empty string."""
    return F.trim(F.regexp_extract(lines, rf"(?:{label_pattern})[ *]*:([^\n]*)", 1))
