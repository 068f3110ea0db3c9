-- uses: holdings, current_documents
WITH owned AS (
    SELECT
        nullif(trim(data.publishers[1], ' '), '') AS publisher,
        account_id,
        appid,
        minutes AS held_minutes,
        sum(minutes) OVER (PARTITION BY appid) AS game_minutes
    FROM holdings
    LEFT JOIN current_documents USING (appid)
)
SELECT
    publisher,
    count(DISTINCT appid) AS games,
    count(DISTINCT account_id) FILTER (held_minutes > 0) AS players,
    sum(held_minutes)::BIGINT AS minutes,
    first(appid ORDER BY game_minutes DESC, appid) AS top_appid,
    max(game_minutes) / nullif(sum(held_minutes), 0) AS top_share
FROM owned
GROUP BY ALL
