-- uses: package_offers, exchange_rate_table, game_prices, current_documents
WITH members AS (
    SELECT
        package_id,
        appid,
        min(round(price::DECIMAL(10, 2) * rate::VARCHAR::DECIMAL(27, 18), 2)) FILTER (currency <> '-') AS offer_brl
    FROM package_offers
    JOIN exchange_rate_table USING (currency)
    WHERE games_in_package > 1
    GROUP BY ALL
)
SELECT
    package_id,
    count(*) AS games,
    count(*) FILTER ((currency IS NULL OR cents IS NULL) AND lower(data.is_free) IS DISTINCT FROM 'true')
        AS unpriced_games,
    min(offer_brl)::DOUBLE AS bundle_brl,
    if(unpriced_games = 0, sum(price_brl), NULL)::DOUBLE AS separate_brl,
    if(unpriced_games = 0, sum(price_brl) - min(offer_brl), NULL)::DOUBLE AS saving_brl
FROM members
JOIN game_prices USING (appid)
JOIN current_documents USING (appid)
GROUP BY package_id
