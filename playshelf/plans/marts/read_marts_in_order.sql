-- uses: gold_playtime, gold_genres, gold_categories
WITH marts AS (
    SELECT 'gold_playtime' AS mart, account_id, appid, NULL::VARCHAR AS label, playtime_forever AS hours
    FROM gold_playtime
    UNION ALL SELECT 'gold_genres', account_id, NULL, genres, playtime_total FROM gold_genres
    UNION ALL SELECT 'gold_categories', account_id, NULL, categories, playtime_total FROM gold_categories
)
SELECT
    mart,
    row_number() OVER (PARTITION BY mart ORDER BY hours DESC, account_id, appid, label) AS position,
    account_id,
    row_number() OVER (PARTITION BY mart, account_id ORDER BY hours DESC, appid, label) AS account_position,
    appid,
    label,
    hours
FROM marts
