-- uses: versions
WITH timeline AS (
    SELECT appid, ingested_at, greatest(
        try_cast(regexp_extract(data.price_overview.discount_percent, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT), 0
    ) AS discount
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY appid, ingested_at ORDER BY version_id DESC) = 1
), periods AS (
    SELECT
        *,
        discount > 0 AND lag(discount) OVER game = 0 AS starts_sale,
        epoch_us(lead(ingested_at) OVER game) // 1000000 - epoch_us(ingested_at) // 1000000 AS lasted
    FROM timeline
    WINDOW game AS (PARTITION BY appid ORDER BY ingested_at)
)
SELECT
    appid,
    count(*) FILTER (starts_sale) AS sales,
    max(ingested_at) FILTER (starts_sale) AS last_sale_at,
    coalesce(sum(lasted) FILTER (discount > 0), 0) / nullif(sum(lasted), 0) AS time_on_sale,
    max(discount) AS deepest_percent,
    arg_max(discount, ingested_at) AS current_percent,
    CASE deepest_percent WHEN 0 THEN 'never_on_sale' WHEN current_percent THEN 'buy_now' ELSE 'wait' END AS advice
FROM periods
GROUP BY appid
