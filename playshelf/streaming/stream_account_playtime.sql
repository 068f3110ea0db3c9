-- uses: holdings
SELECT
    account_id,
    count(*) AS games,
    count(*) FILTER (holdings.minutes > 0) AS played_games,
    sum(holdings.minutes)::BIGINT AS minutes,
    first(appid ORDER BY holdings.minutes DESC, appid) FILTER (holdings.minutes > 0) AS top_appid,
    max(holdings.minutes) / nullif(sum(holdings.minutes), 0) AS top_share
FROM holdings
GROUP BY ALL
