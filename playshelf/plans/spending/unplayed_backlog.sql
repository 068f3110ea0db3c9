-- uses: holdings, gold_prices
SELECT
    account_id,
    count(*) AS games,
    count(*) FILTER (minutes = 0) AS unplayed_games,
    count(*) FILTER (dormant) AS dormant_games,
    coalesce(round(sum(price_brl), 2), 0) AS library_brl,
    coalesce(round(sum(price_brl) FILTER (minutes = 0), 2), 0) AS unplayed_brl,
    coalesce(round(sum(price_brl) FILTER (dormant), 2), 0) AS dormant_brl
FROM (SELECT *, DATE '2025-07-01' - make_timestamp(played_at * 1000000)::DATE > 365 AS dormant FROM holdings)
JOIN gold_prices USING (appid)
GROUP BY ALL
