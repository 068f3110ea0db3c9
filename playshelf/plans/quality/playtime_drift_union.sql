-- uses: snapshot_records
WITH stored AS (
    SELECT *
    FROM (SELECT count(COLUMNS(* EXCLUDE (account_id, ingested_at))) FROM bronze_playtime)
    UNPIVOT (bronze_rows FOR field_name IN (COLUMNS(*)))
), landed AS (
    SELECT
        field.key AS field_name,
        count(*) FILTER (field.type <> 'NULL') AS file_rows,
        min(modified_at) FILTER (field.type <> 'NULL') AS first_seen_at
    FROM snapshot_records, json_each(record) AS field
    GROUP BY ALL
)
SELECT
    field_name,
    stored.bronze_rows IS NULL AS is_new,
    coalesce(bronze_rows, 0) AS bronze_rows,
    coalesce(file_rows, 0) AS file_rows,
    first_seen_at
FROM stored
FULL JOIN landed USING (field_name)
