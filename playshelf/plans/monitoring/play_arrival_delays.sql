-- uses: typed_playtime
WITH delays AS (
    SELECT min(ingest_date) AS ingest_date, epoch_us(min(ingested_at)) // 1000000 - played_at AS delay
    FROM typed_playtime
    WHERE appid IS NOT NULL AND played_at >= epoch(DATE '2025-03-03')
    GROUP BY account_id, appid, played_at
)
SELECT
    ingest_date,
    count(*) AS plays,
    count(*) FILTER (delay >= 48 * 3600) AS late_plays,
    max(delay // 3600) AS longest_hours,
    median(delay // 3600) AS median_hours
FROM delays
WHERE delay >= 0
GROUP BY ALL
