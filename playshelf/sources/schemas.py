"""Declared schemas. Fields are resolved by name: missing fields read as null and undeclared fields are ignored."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
ID = LongType()
TIMESTAMP = TimestampType()


def table(**columns: DataType) -> StructType:
    """Build a schema with the columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def add_fields(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType(schema.fields + table(**columns).fields)


def drop_field(schema: StructType, name: str) -> StructType:
    """Return a copy of the schema without the named field."""
    return StructType([field for field in schema.fields if field.name != name])


def _build_struct(string_fields: str = "", **nested_fields: DataType) -> StructType:
    """Build a struct of string and nested fields, sorted alphabetically to match the bronze layout."""
    return table(
        **dict(
            sorted((dict.fromkeys(string_fields.split(), TEXT) | nested_fields).items())
        )
    )


# Fields of an owned-game record, as named by the owned-games API.
RECORD_FIELDS = [
    "appid",
    "playtime_forever",
    "playtime_windows_forever",
    "playtime_mac_forever",
    "playtime_linux_forever",
    "playtime_deck_forever",
    "rtime_last_played",
    "playtime_disconnected",
    "playtime_2weeks",
]

# Fields of a store document, as named by the store API. All leaf values are stored as strings.
_OFFER = _build_struct(
    "can_get_free_license is_free_license option_description option_text packageid "
    "percent_savings percent_savings_text price_in_cents_with_discount"
)
_RATING_BOARDS = _build_struct(
    bbfc=_build_struct("rating required_age use_age_gate"),
    crl=_build_struct("rating"),
    csrr=_build_struct("descriptors rating"),
    dejus=_build_struct(
        "banned descriptors rating rating_generated required_age use_age_gate"
    ),
    esrb=_build_struct(
        "descriptors display_online_notice interactive_elements rating required_age use_age_gate"
    ),
    fpb=_build_struct("descriptors rating"),
    kgrb=_build_struct("descriptors rating"),
    mda=_build_struct("rating"),
    nzoflc=_build_struct("descriptors rating"),
    oflc=_build_struct("descriptors rating required_age use_age_gate"),
    pegi=_build_struct("descriptors rating required_age use_age_gate"),
    store_germany=_build_struct(
        "banned descriptors rating rating_generated required_age use_age_gate"
    ),
    usk=_build_struct("descriptors rating required_age use_age_gate"),
)
STORE_PAGE = _build_struct(
    "about_the_game background background_raw capsule_image capsule_imagev5 controller_support "
    "detailed_description drm_notice ext_user_account_notice header_image is_free legal_notice "
    "linux_requirements mac_requirements name required_age reviews short_description store_appid "
    "supported_languages type website",
    achievements=_build_struct(
        "total", highlighted=ArrayType(_build_struct("name path"))
    ),
    categories=ArrayType(_build_struct("description id")),
    content_descriptors=_build_struct("notes", ids=TEXT_ARRAY),
    demos=ArrayType(_build_struct("appid description")),
    developers=TEXT_ARRAY,
    dlc=TEXT_ARRAY,
    genres=ArrayType(_build_struct("description id")),
    metacritic=_build_struct("score url"),
    movies=ArrayType(
        _build_struct(
            "highlight id name thumbnail",
            mp4=_build_struct("480 max"),
            webm=_build_struct("480 max"),
        )
    ),
    package_groups=ArrayType(
        _build_struct(
            "description display_type is_recurring_subscription name save_text selection_text title",
            subs=ArrayType(_OFFER),
        )
    ),
    packages=TEXT_ARRAY,
    pc_requirements=_build_struct("minimum recommended"),
    platforms=_build_struct("linux mac windows"),
    price_overview=_build_struct(
        "currency discount_percent final final_formatted initial initial_formatted"
    ),
    publishers=TEXT_ARRAY,
    ratings=_RATING_BOARDS,
    recommendations=_build_struct("total"),
    release_date=_build_struct("coming_soon date"),
    screenshots=ArrayType(_build_struct("id path_full path_thumbnail")),
    support_info=_build_struct("email url"),
)
STORE_DOCUMENT = table(success=TEXT, data=STORE_PAGE)
GAME_ID = "store_appid"

BRONZE_PLAYTIME = table(
    account_id=ID, **dict.fromkeys(RECORD_FIELDS, TEXT), ingested_at=TIMESTAMP
)
BRONZE_DETAILS = table(
    version_id=ID, ingested_at=TIMESTAMP, success=TEXT, data=STORE_PAGE
)

# Ingestion output schemas: the bronze columns, plus lineage columns and any undeclared data.
INGESTED_PLAYTIME = add_fields(
    BRONZE_PLAYTIME,
    file_name=TEXT,
    modified_at=TIMESTAMP,
    extra_fields=MapType(TEXT, TEXT),
    nested_record=TEXT,
)
INGESTED_DETAILS = add_fields(
    BRONZE_DETAILS, file_name=TEXT, modified_at=TIMESTAMP, document=TEXT
)

# Bronze schemas registered in the catalog. They omit two-week playtime and demos, which no mart reads.
REGISTERED_PLAYTIME_SCHEMA = drop_field(BRONZE_PLAYTIME, "playtime_2weeks")
REGISTERED_DETAILS_SCHEMA = add_fields(
    drop_field(BRONZE_DETAILS, "data"), data=drop_field(STORE_PAGE, "demos")
)

SNAPSHOT_FILES = table(
    account_id=ID, file_name=TEXT, modified_at=TIMESTAMP, content=TEXT
)
DETAIL_FILES = table(file_name=TEXT, modified_at=TIMESTAMP, content=TEXT)

# Manifest schemas: the metadata a landing folder records for each file.
SNAPSHOT_MANIFEST = add_fields(
    drop_field(SNAPSHOT_FILES, "content"),
    reply_id=ID,
    game_count=ID,
    records=ID,
    total_minutes=ID,
)
DOCUMENT_MANIFEST = add_fields(
    drop_field(DETAIL_FILES, "content"),
    reply_id=ID,
    success=BooleanType(),
    store_appid=TEXT,
    name=TEXT,
    price_final=TEXT,
)

LIBRARY_REPLIES = table(
    reply_id=ID,
    account_id=ID,
    fetched_at=TIMESTAMP,
    http_status=IntegerType(),
    body=TEXT,
)
DETAIL_REPLIES = table(
    reply_id=ID, appid=TEXT, fetched_at=TIMESTAMP, http_status=IntegerType(), body=TEXT
)
RATE_QUOTES = table(
    quote_id=ID,
    currency=TEXT,
    fetched_at=TIMESTAMP,
    http_status=IntegerType(),
    body=TEXT,
)
HARDWARE_SCORES = table(score_id=ID, kind=TEXT, name=TEXT, score=ID)
