-- uses: holdings
WITH games AS (
    SELECT
        appid,
        count(*) AS owners,
        count(*) FILTER (holdings.minutes > 0) AS players,
        sum(holdings.minutes)::BIGINT AS minutes,
        median(holdings.minutes) FILTER (holdings.minutes > 0) AS median_minutes
    FROM holdings
    GROUP BY ALL
)
SELECT *, 100 * minutes / nullif(sum(minutes) OVER (), 0) AS share_percent, rank() OVER (ORDER BY minutes DESC) AS place
FROM games
