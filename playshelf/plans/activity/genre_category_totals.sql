-- uses: holdings, game_genres
WITH game_categories AS (
    SELECT appid, unnest(category_ids) AS category_id FROM current_documents
), cells AS (
    SELECT appid, 'both' AS grain, genre_id, category_id FROM game_genres JOIN game_categories USING (appid)
    UNION ALL SELECT appid, 'genre', genre_id, NULL FROM game_genres
    UNION ALL SELECT appid, 'category', NULL, category_id FROM game_categories
    UNION ALL SELECT DISTINCT appid, 'all', NULL, NULL FROM holdings
)
SELECT
    grain,
    genre_id,
    category_id,
    count(*) AS holdings,
    count(DISTINCT account_id) AS accounts,
    sum(minutes)::BIGINT AS minutes
FROM holdings
JOIN cells USING (appid)
GROUP BY ALL
