-- uses: holdings, current_documents
SELECT
    account_id,
    system,
    count(*) FILTER (lower(flag) = 'true') AS supported_games,
    count(*) FILTER (lower(flag) = 'false') AS unsupported_games,
    count(*) - supported_games - unsupported_games AS unknown_games,
    coalesce(sum(minutes) FILTER (lower(flag) = 'true'), 0) / nullif(sum(minutes), 0) AS time_share
FROM (
    SELECT
        account_id,
        minutes,
        unnest(['windows', 'mac', 'linux']) AS system,
        unnest([data.platforms.windows, data.platforms.mac, data.platforms.linux]) AS flag
    FROM holdings
    LEFT JOIN current_documents USING (appid)
)
GROUP BY account_id, system
