-- uses: typed_playtime
SELECT
    ingest_date,
    CASE
        WHEN appid IS NULL THEN 'bad_appid'
        WHEN minutes IS NULL OR minutes < 0 THEN 'bad_minutes'
        WHEN played_at IS NULL OR played_at < 0 THEN 'bad_time'
        WHEN to_timestamp(played_at) > ingested_at THEN 'future_time'
        WHEN played_at = 0 AND minutes > 0 THEN 'minutes_without_time'
        ELSE 'ok'
    END AS verdict,
    count(*) AS row_count,
    count(DISTINCT account_id) AS accounts
FROM typed_playtime
GROUP BY ALL
