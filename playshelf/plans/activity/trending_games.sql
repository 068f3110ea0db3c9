-- uses: plays
WITH weeks AS (
    SELECT appid, date_trunc('week', play_date)::DATE AS week, count(DISTINCT account_id) AS players
    FROM plays
    GROUP BY ALL
), gains AS (
    SELECT later.*, later.players - coalesce(earlier.players, 0) AS gain
    FROM weeks AS later
    LEFT JOIN weeks AS earlier ON earlier.appid = later.appid AND earlier.week = later.week - 7
    WHERE later.week BETWEEN DATE '2025-03-10' AND DATE '2025-06-23'
)
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY gain DESC, appid))::INT AS place, appid, players, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
