WITH writes AS (
    SELECT DISTINCT file_name, modified_at, try(json(content)) AS document
    FROM detail_files
    WHERE file_name LIKE '%.json' AND json_type(document) = 'OBJECT'
), good AS (
    SELECT file_name, max(modified_at) AS good_at, arg_max(document, modified_at) AS document
    FROM writes
    WHERE (document -> 'success')::VARCHAR = 'true'
    GROUP BY ALL
)
SELECT
    file_name,
    last_write_at,
    last_write_at IS NOT DISTINCT FROM good_at AS available,
    good_at,
    document ->> '$.data.name' AS name,
    document ->> '$.data.price_overview.currency' AS currency,
    document ->> '$.data.price_overview.final' AS price_final
FROM (SELECT file_name, max(modified_at) AS last_write_at FROM writes GROUP BY ALL)
LEFT JOIN good USING (file_name)
