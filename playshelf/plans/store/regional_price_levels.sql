-- uses: versions, usable_quotes
WITH listed AS (
    SELECT
        appid,
        currency,
        try_cast(regexp_extract(data.price_overview.initial, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) / 100 AS price
    FROM versions
    WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY appid, currency ORDER BY ingested_at DESC, version_id DESC) = 1
), rates AS (
    SELECT currency, last(bid ORDER BY fetched_at, quote_id)::DOUBLE AS rate
    FROM usable_quotes
    WHERE currency <> '-'
    GROUP BY currency
), ratios AS (
    SELECT currency, ln(price * coalesce(rate, 1)) - avg(ln(price * coalesce(rate, 1))) OVER game AS log_ratio
    FROM listed
    LEFT JOIN rates USING (currency)
    WHERE rate IS NOT NULL OR currency = 'BRL'
    WINDOW game AS (PARTITION BY appid)
    QUALIFY count(*) OVER game > 1
)
SELECT currency, count(*) AS games, exp(avg(log_ratio)) AS price_level
FROM ratios
GROUP BY currency
