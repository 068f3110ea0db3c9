-- uses: plays
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY account_id, appid) AS first_week
    FROM (SELECT DISTINCT account_id, appid, date_trunc('week', play_date)::DATE AS week FROM plays)
)
SELECT
    appid,
    week,
    count(*) FILTER (week = first_week) AS started,
    count(*) FILTER (week > first_week AND played_before) AS stayed,
    count(*) FILTER (week > first_week AND played_before IS NULL) AS returned,
    count(*) FILTER (first_week IS NULL) AS lapsed
FROM weeks
FULL JOIN (SELECT account_id, appid, week + 7 AS week, true AS played_before FROM weeks) USING (account_id, appid, week)
WHERE week BETWEEN DATE '2025-03-03' AND DATE '2025-06-23'
GROUP BY ALL
