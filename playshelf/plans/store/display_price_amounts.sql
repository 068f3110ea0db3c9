WITH prices AS (
    SELECT DISTINCT
        version_id,
        data.price_overview AS price,
        regexp_extract(data.price_overview.final_formatted, '(?s)[0-9](.*[0-9])?') AS shown
    FROM bronze_details
    WHERE data.price_overview IS NOT NULL
)
SELECT
    version_id,
    coalesce(price.currency, '-') AS currency,
    try_cast(regexp_replace(shown, '[^0-9]', '', 'g') AS DOUBLE) / if(regexp_matches(shown, '[.,][0-9]{2}$'), 100, 1)
        AS shown_price,
    try_cast(regexp_extract(price.final, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) / 100 AS stored_price,
    shown_price = stored_price AS agrees
FROM prices
