-- uses: gold_bigtable, exchange_rate_table
SELECT
    currency,
    appid,
    price,
    CASE WHEN price = 0 THEN true ELSE flagged END AS is_free,
    rate,
    if(flagged, 0, round(price::DECIMAL(10, 2) * rate::VARCHAR::DECIMAL(27, 18), 2))::DOUBLE AS price_brl
FROM (SELECT DISTINCT appid, currency, price, is_free AS flagged FROM gold_bigtable)
LEFT JOIN exchange_rate_table USING (currency)
