-- uses: gold_bigtable, gold_playtime, gold_genres, gold_prices
WITH libraries AS (
    SELECT account_id, count(appid) AS games, coalesce(sum(price_brl), 0) AS library_brl
    FROM (SELECT DISTINCT account_id, appid FROM gold_bigtable)
    LEFT JOIN gold_prices USING (appid)
    GROUP BY ALL
), favourites AS (
    SELECT account_id, first(genres ORDER BY playtime_total DESC, genres) AS top_genre
    FROM gold_genres
    WHERE genres IS NOT NULL AND playtime_total IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, games, coalesce(hours, 0) AS hours, top_genre, library_brl
FROM libraries
LEFT JOIN (SELECT account_id, sum(playtime_forever) AS hours FROM gold_playtime GROUP BY ALL) USING (account_id)
LEFT JOIN favourites USING (account_id)
