-- uses: versions
WITH unchanged AS (
    SELECT version_id
    FROM (SELECT DISTINCT version_id, ingested_at, json_array(success, data)::VARCHAR AS content FROM bronze_details)
    JOIN (SELECT DISTINCT version_id, appid FROM versions) USING (version_id)
    WINDOW in_order AS (PARTITION BY appid ORDER BY ingested_at, version_id)
    QUALIFY content = lag(content) OVER in_order AND lead(version_id) OVER in_order IS NOT NULL
)
SELECT
    timezone('UTC', ingested_at)::DATE AS ingest_date,
    count(*) AS rows_before,
    count(DISTINCT version_id) FILTER (version_id NOT IN (SELECT version_id FROM unchanged)) AS rows_after
FROM bronze_details
GROUP BY ALL
