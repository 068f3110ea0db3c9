-- uses: typed_playtime
WITH players AS (
    SELECT *, count(*) OVER (PARTITION BY appid) AS audience
    FROM (SELECT DISTINCT account_id, appid FROM typed_playtime WHERE appid IS NOT NULL AND minutes > 0)
), pairs AS (
    SELECT
        one.appid,
        other.appid AS other_appid,
        count(*) AS shared_players,
        count(*) / (one.audience + other.audience - count(*)) AS similarity
    FROM players AS one
    JOIN players AS other ON one.account_id = other.account_id AND one.appid <> other.appid
    GROUP BY one.appid, other.appid, one.audience, other.audience
    HAVING count(*) >= 3
)
SELECT
    appid,
    (row_number() OVER (PARTITION BY appid ORDER BY similarity DESC, other_appid))::INT AS place,
    other_appid,
    shared_players,
    similarity
FROM pairs
QUALIFY place <= 10
