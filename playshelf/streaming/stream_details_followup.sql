WITH requests AS (
    SELECT DISTINCT reply_id, account_id, fetched_at, unnest(try(json(body)) ->> '$.response.games[*].appid') AS appid
    FROM library_replies
), good AS (
    SELECT appid, fetched_at
    FROM detail_replies
    WHERE (try(json(body)) -> ('/' || appid || '/success'))::VARCHAR = 'true'
)
SELECT reply_id, account_id, count(DISTINCT requests.appid) AS games, count(DISTINCT good.appid) AS served
FROM requests
LEFT JOIN good
    ON good.appid = requests.appid
    AND good.fetched_at BETWEEN requests.fetched_at AND requests.fetched_at + INTERVAL 12 HOUR
WHERE requests.appid IS NOT NULL
GROUP BY ALL
