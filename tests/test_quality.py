"""Tests that flattening, schema drift handling and validation are lossless."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playshelf.plans.loading.evolution import evolve_bronze_schema
from playshelf.plans.quality import drift, validation
from playshelf.plans.store.texts import flatten_documents, flatten_details
from playshelf.sources.dataset import Dataset
from playshelf.sources.lakehouse import Lakehouse
from playshelf.sources.schemas import BRONZE_DETAILS, BRONZE_PLAYTIME, STORE_PAGE, TEXT
from tests.support import (
    run_reference_sql,
    make_playtime_row,
    record,
    rows,
    make_snapshot_row,
    write_tables,
)


def test_flattened_documents_round_trip(spark, awkward_data):
    fields = [
        (
            F.col(field.name)
            if field.dataType == TEXT
            else F.from_json(field.name, field.dataType)
        )
        for field in STORE_PAGE
    ]
    restored_df = flatten_details(spark, awkward_data).select("version_id", *fields)
    original_df = Dataset(spark, awkward_data).details.select("version_id", "data.*")
    assert sorted(restored_df.collect()) == sorted(original_df.collect())


def test_flatten_adds_column_for_new_field(spark):
    details_df = spark.sql(
        "SELECT 1 AS version_id, named_struct('name', ' A ', 'new.field', array(1, 1)) AS data"
    )
    assert flatten_documents(details_df).first().asDict() == {
        "version_id": 1,
        "name": " A ",
        "new.field": "[1,1]",
    }


def iter_typed_paths(value, path):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for name, child in value.items():
            yield from iter_typed_paths(child, f"{path}.{name}")
    if isinstance(value, list):
        for element in value:
            yield from iter_typed_paths(element, f"{path}[]")


def test_drift_report_counts_every_path_of_every_document(spark, awkward_data):
    expected = Counter()
    for file_name, _, content in set(rows(Dataset(spark, awkward_data).detail_files)):
        try:
            document = json.loads(content)
        except ValueError:
            continue
        if file_name.endswith(".json") and isinstance(document, dict):
            expected.update(
                {
                    typed_path
                    for key, value in document.items()
                    for typed_path in iter_typed_paths(value, key)
                }
            )

    report = rows(drift.details_drift_report(spark, awkward_data))
    assert {
        (path, json_type): document_count
        for path, json_type, document_count, _ in report
    } == expected
    in_bronze = {path: is_declared for path, _, _, is_declared in report}
    assert all(
        in_bronze[path]
        for path in (
            "success",
            "data.mac_requirements",
            "data.genres[]",
            "data.genres[].id",
        )
    )
    assert not any(
        in_bronze[path]
        for path in ("data.mac_requirements.minimum", "data.unheard_of[][].deep")
    )


def find_undeclared_leaves(value, schema, path=""):
    """Recursively yield (path, value) for each JSON leaf that the schema does not declare."""
    if schema == TEXT or value is None:
        return
    if isinstance(value, dict):
        field_types = {
            field.name: field.dataType for field in getattr(schema, "fields", [])
        }
        for name, child in value.items():
            yield from find_undeclared_leaves(
                child, field_types.get(name), f"{path}.{name}" if path else name
            )
    elif isinstance(value, list):
        for element in value:
            yield from find_undeclared_leaves(
                element, getattr(schema, "elementType", None), f"{path}[]"
            )
    elif schema is None:
        yield path, value if isinstance(value, str) else json.dumps(value)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_schema_evolution_preserves_all_undeclared_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = Counter()
    dataset = Dataset(spark, data_dir)
    seen_keys = set(
        rows(dataset.playtime.select("account_id", "appid", "rtime_last_played"))
    )
    sort_keys = [(name, "ascending") for name in ("modified_at", "file_name", "place")]
    for row in (
        run_reference_sql("snapshot_records", data_dir).sort_by(sort_keys).to_pylist()
    ):
        key = row["account_id"], row["appid"], row["rtime_last_played"]
        if None in key or key not in seen_keys:
            seen_keys.add(key)
            source = (
                "playtime",
                row["account_id"],
                row["file_name"],
                row["modified_at"],
                row["appid"],
            )
            expected.update(
                (*source, *leaf)
                for leaf in find_undeclared_leaves(
                    json.loads(row["record"]), BRONZE_PLAYTIME
                )
            )
    contents = {
        (name, modified_at): content
        for name, modified_at, content in rows(dataset.detail_files)
    }
    for row in run_reference_sql("ingest_details", data_dir).to_pylist():
        file_version = row["file_name"], row["modified_at"]
        leaves = find_undeclared_leaves(
            json.loads(contents[file_version]), BRONZE_DETAILS
        )
        expected.update(
            ("details", None, *file_version, row["store_appid"], *leaf)
            for leaf in leaves
        )
    assert expected and Counter(rows(evolve_bronze_schema(spark, data_dir))) == expected


def test_drifted_fields_are_read_by_name_from_the_combined_table(
    spark, tmp_path, folder
):
    records = [record(2, cloud=5), record(3, cloud="unknown", borrowed=True)]
    data_dir = write_tables(
        tmp_path / "data",
        bronze_playtime=[make_playtime_row(1, 1)],
        snapshot_files=[make_snapshot_row(1, "a.json", "2025-06-20", records)] * 2,
    )
    drift.playtime_drift_union(spark, data_dir, folder.path)
    combined_df = Lakehouse.at(spark, folder.path).read(drift.ALL_PLAYTIME)
    assert rows(
        combined_df.select("appid", "extra_fields.cloud", "extra_fields.borrowed")
    ) == [("1", None, None), ("2", "5", None), ("3", "unknown", "true")]


def test_validation_routes_each_row_unchanged_to_clean_or_quarantine(
    spark, awkward_data, folder
):
    validation.validate_bronze_playtime(spark, awkward_data, folder.path)
    lakehouse = Lakehouse.at(spark, folder.path)
    quarantine_df = lakehouse.read(validation.QUARANTINE)
    assert quarantine_df.filter("verdict = 'ok'").isEmpty()
    assert rows(
        lakehouse.read(validation.CLEAN).union(quarantine_df.drop("verdict"))
    ) == rows(Dataset(spark, awkward_data).playtime)
