"""Reshape nested columns and handle schema drift, based on the schema or data rather than a fixed field list."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the expensive expression ``value`` as a column and keep the rows where it is not null.

    With a plain filter, Spark would inline the expression into the predicate and evaluate it twice.
    """
    return df.withColumn(name, F.explode(F.array(value))).filter(
        F.col(name).isNotNull()
    )


def struct_fields_as_strings(df: DataFrame, struct_col: str) -> dict[str, Column]:
    """Return each struct field as a string column, keyed by name. Nested types become JSON so they round-trip."""
    fields = {}
    for field in df.schema[struct_col].dataType.fields:
        value = F.col(struct_col)[field.name]
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        fields[field.name] = F.to_json(value) if is_nested else value.cast("string")
    return fields


def schema_paths(data_type: DataType, path: str = "") -> Iterator[tuple[str, DataType]]:
    """Recursively yield the path and type of each nested field, such as ``genres``, ``genres[]`` and ``genres[].id``."""
    if isinstance(data_type, StructType):
        children = [
            (f"{path}.{field.name}" if path else field.name, field.dataType)
            for field in data_type.fields
        ]
    elif isinstance(data_type, ArrayType):
        children = [(f"{path}[]", data_type.elementType)]
    else:
        children = []
    for child_path, child_type in children:
        yield child_path, child_type
        yield from schema_paths(child_type, child_path)


def drop_map_keys(map_col: Column, keys: list[str]) -> Column:
    """Remove the given keys from a map column."""
    return F.map_filter(map_col, lambda key, _: ~key.isin(keys))
