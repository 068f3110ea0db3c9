-- uses: holdings
WITH libraries AS (
    SELECT account_id, appid, count(*) OVER (PARTITION BY account_id) AS games FROM holdings QUALIFY games >= 5
)
SELECT
    one.account_id,
    other.account_id AS other_account_id,
    count(*) AS shared_games,
    count(*) / (one.games + other.games - count(*)) AS similarity
FROM libraries AS one
JOIN libraries AS other ON one.appid = other.appid AND one.account_id < other.account_id
GROUP BY one.account_id, other.account_id, one.games, other.games
HAVING similarity >= 0.6
