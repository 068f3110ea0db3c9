-- uses: current_documents, requirement_fields
WITH stated AS (
    SELECT
        appid,
        tier,
        regexp_extract(upper(memory), '([0-9]+(?:\.[0-9]+)?) *([MG])B', ['amount', 'unit']) AS ram,
        regexp_extract(upper(storage), '([0-9]+(?:\.[0-9]+)?) *([MG])B', ['amount', 'unit']) AS disk
    FROM requirement_fields
    WHERE platform = 'pc'
), sizes AS (
    SELECT
        appid,
        tier,
        try_cast(ram.amount AS DOUBLE) * if(ram.unit = 'G', 1024, 1) AS memory_mb,
        try_cast(disk.amount AS DOUBLE) * if(disk.unit = 'G', 1024, 1) AS storage_mb,
        CASE
            WHEN memory_mb > 8192 OR storage_mb > 51200 THEN 'too_heavy'
            WHEN memory_mb IS NOT NULL AND storage_mb IS NOT NULL THEN 'fits'
        END AS fit
    FROM stated
)
SELECT
    appid,
    max(memory_mb) FILTER (tier = 'minimum') AS memory_mb,
    max(storage_mb) FILTER (tier = 'minimum') AS storage_mb,
    coalesce(max(fit) FILTER (tier = 'minimum'), 'unknown') AS minimum_fit,
    coalesce(max(fit) FILTER (tier = 'recommended'), 'unknown') AS recommended_fit
FROM current_documents
LEFT JOIN sizes USING (appid)
GROUP BY ALL
