-- uses: versions, usable_quotes
WITH converted AS (
    SELECT
        version_id,
        appid,
        ingested_at,
        versions.currency,
        cents / 100 AS price,
        coalesce(bid, 1)::VARCHAR::DOUBLE AS rate,
        fetched_at AS quoted_at,
        round(cents::DECIMAL(10, 0) * coalesce(bid, 1::DECIMAL(27, 18))) / 100 AS price_brl
    FROM versions
    LEFT JOIN usable_quotes ON usable_quotes.currency = versions.currency AND fetched_at <= ingested_at
    WHERE versions.currency IS NOT NULL AND cents IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT *, min(price_brl) OVER (PARTITION BY appid ORDER BY ingested_at) AS lowest_brl
FROM converted
