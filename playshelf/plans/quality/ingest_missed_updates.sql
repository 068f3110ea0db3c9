-- uses: typed_playtime, snapshot_records
WITH stored AS (
    SELECT account_id, raw.appid AS appid, raw.rtime_last_played, max(minutes) AS stored_minutes
    FROM typed_playtime
    GROUP BY ALL
)
SELECT
    account_id,
    appid,
    rtime_last_played,
    stored_minutes,
    max(minutes) AS seen_minutes,
    max(minutes - stored_minutes) AS missed_minutes,
    min(modified_at) AS first_seen_at
FROM snapshot_records
JOIN stored USING (account_id, appid, rtime_last_played)
WHERE minutes > stored_minutes
GROUP BY ALL
