-- uses: usable_quotes
WITH calls AS (
    SELECT 'library' AS service, fetched_at, http_status, body,
        len(try(json(body)) -> '$.response.games[*]') > 0 AS usable
    FROM library_replies
    UNION ALL
    SELECT 'store', fetched_at, http_status, body, len(members) = 1 AND json_type(members[1]) = 'OBJECT'
    FROM (SELECT *, try(json(body)) -> '$.*' AS members FROM detail_replies)
    UNION ALL
    SELECT 'rates', fetched_at, http_status, body, quote_id IN (SELECT quote_id FROM usable_quotes)
    FROM rate_quotes
)
SELECT
    service,
    fetched_at,
    CASE
        WHEN usable THEN 'usable'
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status = 429 THEN 'throttled'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_valid(body) IS NOT TRUE THEN 'unreadable'
        ELSE 'empty'
    END AS outcome
FROM calls
