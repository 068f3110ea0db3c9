-- uses: versions
WITH timeline AS (
    SELECT appid, ingested_at, version_id, to_json(data) AS page
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY appid, ingested_at ORDER BY version_id DESC) = 1
), fields AS (
    SELECT appid, ingested_at, version_id, unnest(json_keys(page)) AS field, unnest(page -> '$.*')::VARCHAR AS content
    FROM timeline
), differing AS (
    SELECT *
    FROM fields
    WINDOW in_order AS (PARTITION BY appid, field ORDER BY ingested_at)
    QUALIFY row_number() OVER in_order > 1 AND content IS DISTINCT FROM lag(content) OVER in_order
)
SELECT appid, ingested_at, version_id, list(field ORDER BY field) AS changed_fields
FROM differing
GROUP BY ALL
