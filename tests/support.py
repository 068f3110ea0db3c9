"""Test helpers for building small input tables and comparing results."""

import json
import os
import shutil
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import numpy
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playshelf.expected import expected_sql
from playshelf.sources import schemas
from playshelf.sources.folders import Folder

TABLE_SCHEMAS = {
    "bronze_playtime": schemas.BRONZE_PLAYTIME,
    "bronze_details": schemas.BRONZE_DETAILS,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "detail_files": schemas.DETAIL_FILES,
    "library_replies": schemas.LIBRARY_REPLIES,
    "detail_replies": schemas.DETAIL_REPLIES,
    "rate_quotes": schemas.RATE_QUOTES,
}


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def to_epoch_seconds(timestamp: str) -> int:
    return int(at(timestamp).timestamp())


def _to_text(value: object) -> str | None:
    return None if value is None else str(value)


def _to_json(value: object) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, indent=2)
    )


def make_playtime_row(
    account_id, appid, minutes=0, played_at=0, ingested="2025-03-03 03:00"
) -> dict:
    return {
        "account_id": account_id,
        "appid": _to_text(appid),
        "playtime_forever": _to_text(minutes),
        "rtime_last_played": _to_text(played_at),
        "ingested_at": at(ingested),
    }


def make_details_row(
    version_id, appid, ingested="2025-03-03 04:00", **page_fields
) -> dict:
    data = {"store_appid": _to_text(appid), **page_fields}
    return {
        "version_id": version_id,
        "ingested_at": at(ingested),
        "success": "true",
        "data": data,
    }


def labels(*ids: int) -> list[dict]:
    return [
        {"id": str(label_id), "description": f"Label {label_id}"} for label_id in ids
    ]


def record(appid, minutes=0, played_at=0, **extra_fields) -> dict:
    return {
        "appid": appid,
        "playtime_forever": minutes,
        "rtime_last_played": played_at,
        **extra_fields,
    }


def make_snapshot_row(account_id, name, modified_at, content) -> dict:
    return {
        "account_id": account_id,
        "file_name": name,
        "modified_at": at(modified_at),
        "content": _to_json(content),
    }


def make_document_file_row(name, modified_at, content) -> dict:
    return {
        "file_name": name,
        "modified_at": at(modified_at),
        "content": _to_json(content),
    }


def library_reply(reply_id, account_id, fetched, games) -> dict:
    body = {"response": {"games": games}} if isinstance(games, list) else games
    return {
        "reply_id": reply_id,
        "account_id": account_id,
        "fetched_at": at(fetched),
        "body": _to_json(body),
    }


def detail_reply(reply_id, appid, fetched, document) -> dict:
    body = {appid: document} if isinstance(document, dict) else document
    return {
        "reply_id": reply_id,
        "appid": appid,
        "fetched_at": at(fetched),
        "body": _to_json(body),
    }


def quote(quote_id, currency, fetched, bid, status=200) -> dict:
    body = _to_json({f"{currency}BRL": {"bid": bid}})
    return {
        "quote_id": quote_id,
        "currency": currency,
        "fetched_at": at(fetched),
        "http_status": status,
        "body": body,
    }


def _to_arrow(table: str, table_rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(table_rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_input_df(
    spark: SparkSession, table: str, table_rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the given input table's schema. Missing fields are null."""
    return spark.createDataFrame(_to_arrow(table, table_rows))


def write_tables(path: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a data directory as Parquet. Omitted tables are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow(table, tables.get(table, [])), path / f"{table}.parquet"
        )
    return str(path)


def write_file(folder: Folder, name: str, content: object, modified_at: str) -> None:
    """Write a file with the given modification time, simulating an external producer."""
    path = Path(folder.path) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(_to_json(content), encoding="utf-8")
    os.utime(path, (to_epoch_seconds(modified_at), to_epoch_seconds(modified_at)))


def copy_data_as_of(data_dir: str, path: Path, cutoff: str) -> str:
    """Copy a data directory, keeping only rows that arrived before ``cutoff``."""
    tables = {}
    for table, schema in TABLE_SCHEMAS.items():
        time_col = next(
            field.name for field in schema if field.dataType == schemas.TIMESTAMP
        )
        tables[table] = pq.read_table(
            f"{data_dir}/{table}.parquet", filters=[(time_col, "<", at(cutoff))]
        ).to_pylist()
    return write_tables(path, **tables)


def copy_shuffled_parts(
    data_dir: str,
    path: Path,
    parts: Iterable[int],
    of: int,
    fixed: str = "bronze_details",
) -> str:
    """Add the given ``parts`` of each table to ``path`` as files out of time order. Copy ``fixed`` in full."""
    path.mkdir(exist_ok=True)
    shutil.copyfile(f"{data_dir}/{fixed}.parquet", path / f"{fixed}.parquet")
    for table in TABLE_SCHEMAS.keys() - {fixed}:
        (path / f"{table}.parquet").mkdir(exist_ok=True)
        source_table = pq.read_table(f"{data_dir}/{table}.parquet")
        for part in parts:
            pq.write_table(
                source_table[part::of],
                path / f"{table}.parquet" / f"part-{part}.parquet",
            )
    return str(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    records = zip(*[column.to_pylist() for column in df.toArrow().columns])
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the package's reference SQL files in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(expected_sql(name)))


def assert_matches(df: DataFrame, reference: pa.Table) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order. Floats use a small tolerance."""
    assert df.columns == reference.column_names
    with duckdb.connect() as connection:
        actual_rel, expected_rel = (
            connection.from_arrow(table).order("ALL")
            for table in (df.toArrow(), reference)
        )
        assert actual_rel.types == expected_rel.types
        actual = pa.table(actual_rel)
        expected = pa.table(expected_rel)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            numpy.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            assert {name: actual[name].to_pylist()} == {
                name: expected[name].to_pylist()
            }


@contextmanager
def crash_on_publish(number: int) -> Iterator[None]:
    """Simulate a crash just before the ``number``-th folder publish and assert that the block raises."""
    original_move_to = Folder.move_to
    move_targets = []

    def failing_move_to(source: Folder, target: Folder) -> None:
        move_targets.append(target)
        if len(move_targets) == number:
            raise OSError("simulated crash")
        original_move_to(source, target)

    with mock.patch.object(Folder, "move_to", failing_move_to), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
