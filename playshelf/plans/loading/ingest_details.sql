WITH last_of_day AS (
    SELECT file_name, modified_at, try(json(content)) AS document
    FROM detail_files
    WHERE file_name LIKE '%.json'
    QUALIFY row_number() OVER (PARTITION BY file_name, timezone('UTC', modified_at)::DATE ORDER BY modified_at DESC) = 1
)
SELECT
    file_name,
    modified_at,
    document ->> 'success' AS success,
    document ->> '$.data.store_appid' AS store_appid,
    document ->> '$.data.name' AS name,
    document ->> '$.data.required_age' AS required_age,
    document ->> '$.data.price_overview.final' AS price_final,
    CASE WHEN json_type(document, '$.data.genres') = 'ARRAY' THEN json_array_length(document, '$.data.genres')::INT END
        AS genre_count
FROM last_of_day
WHERE json_type(document) = 'OBJECT'
