-- uses: silver_details, exchange_rate_table
SELECT appid, if(is_free, 0, round(price::DECIMAL(10, 2) * rate::VARCHAR::DECIMAL(27, 18), 2)) AS price_brl
FROM (SELECT DISTINCT store_appid AS appid, currency, price, is_free FROM silver_details)
JOIN exchange_rate_table USING (currency)
