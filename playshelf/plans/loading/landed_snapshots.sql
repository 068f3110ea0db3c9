SELECT
    account_id,
    strftime(timezone('UTC', fetched_at), '%Y-%m-%d_%H-%M-%S.json') AS file_name,
    fetched_at,
    try(json(body)) -> '$.response.games[*]' AS games
FROM library_replies
WHERE len(games) > 0
QUALIFY row_number() OVER (PARTITION BY account_id, file_name ORDER BY fetched_at DESC, reply_id DESC) = 1
