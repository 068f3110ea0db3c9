-- uses: holdings, gold_prices
SELECT
    account_id,
    appid,
    price_brl,
    minutes / 60 AS hours,
    price_brl / nullif(hours, 0) AS brl_per_hour,
    (row_number() OVER (
        PARTITION BY account_id ORDER BY round(price_brl * 100) / nullif(minutes, 0) NULLS LAST, appid
    ))::INT AS place
FROM holdings
JOIN gold_prices USING (appid)
WHERE price_brl > 0
