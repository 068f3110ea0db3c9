-- uses: typed_playtime, versions
WITH months AS (
    SELECT DISTINCT date_trunc('month', timezone('UTC', ingested_at))::DATE AS batch_month
    FROM (SELECT ingested_at FROM bronze_playtime UNION SELECT ingested_at FROM bronze_details)
), held AS (
    SELECT
        batch_month,
        account_id,
        appid,
        coalesce((max([played_at, minutes]) FILTER (minutes > 0 AND played_at IS NOT NULL))[2], 0) AS minutes
    FROM months
    JOIN typed_playtime ON ingest_date <= last_day(batch_month) AND appid IS NOT NULL
    GROUP BY batch_month, account_id, appid
), documents AS (
    SELECT batch_month, appid, genre_ids
    FROM months
    JOIN versions ON timezone('UTC', ingested_at)::DATE <= last_day(batch_month)
    QUALIFY row_number() OVER (PARTITION BY batch_month, appid ORDER BY ingested_at DESC, version_id DESC) = 1
)
SELECT batch_month, genre_id, count(*) AS holdings, sum(minutes)::BIGINT AS minutes
FROM held
LEFT JOIN (SELECT batch_month, appid, unnest(genre_ids) AS genre_id FROM documents) USING (batch_month, appid)
GROUP BY ALL
