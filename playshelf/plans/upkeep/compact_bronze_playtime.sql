-- uses: typed_playtime
WITH judged AS (
    SELECT
        ingest_date,
        minutes,
        raw.appid IS NULL OR raw.rtime_last_played IS NULL OR 1 = row_number() OVER (
            PARTITION BY account_id, raw.appid, raw.rtime_last_played ORDER BY ingested_at, minutes DESC NULLS LAST
        ) AS stays
    FROM typed_playtime
)
SELECT
    ingest_date,
    count(*) AS rows_before,
    count(*) FILTER (stays) AS rows_after,
    coalesce(sum(minutes) FILTER (stays), 0)::BIGINT AS minutes_after
FROM judged
GROUP BY ALL
