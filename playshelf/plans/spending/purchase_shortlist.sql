-- uses: holdings, game_genres, game_prices, games_fit_pc, current_documents
WITH favourites AS (
    SELECT account_id, genre_id
    FROM holdings
    JOIN game_genres USING (appid)
    GROUP BY account_id, genre_id
    HAVING sum(minutes) > 0
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY sum(minutes) DESC, genre_id) = 1
), costs AS (
    SELECT appid, price_brl::VARCHAR::DOUBLE AS price_brl, sum(minutes)::BIGINT / (60 * count(*)) AS expected_hours
    FROM holdings
    JOIN game_prices USING (appid)
    JOIN games_fit_pc USING (appid)
    WHERE price_brl > 0 AND minimum_fit <> 'too_heavy'
        AND appid IN (SELECT appid FROM current_documents WHERE lower(trim(data.type)) = 'game')
    GROUP BY ALL
    HAVING count(*) >= 3 AND sum(minutes) > 0
)
SELECT
    account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY price_brl / expected_hours, appid))::INT AS place,
    appid,
    genre_id,
    price_brl,
    expected_hours,
    price_brl / expected_hours AS brl_per_hour
FROM favourites
JOIN game_genres USING (genre_id)
JOIN costs USING (appid)
ANTI JOIN holdings USING (account_id, appid)
QUALIFY place <= 5
