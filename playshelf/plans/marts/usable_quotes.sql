SELECT
    currency,
    fetched_at,
    quote_id,
    try_cast(try(json(body)) ->> ('/' || currency || 'BRL/bid') AS DECIMAL(27, 18)) AS bid
FROM rate_quotes
WHERE http_status = 200 AND bid > 0
