-- uses: typed_playtime
SELECT
    account_id,
    appid,
    played_at,
    max(minutes) AS counter,
    lag(max(minutes)) OVER in_order AS earlier,
    lag(played_at) OVER in_order AS earlier_at
FROM typed_playtime
WHERE appid IS NOT NULL AND minutes >= 0 AND played_at >= 0
GROUP BY account_id, appid, played_at
WINDOW in_order AS (PARTITION BY account_id, appid ORDER BY played_at)
