-- uses: holdings, gold_prices, game_genres
WITH spending AS (
    SELECT
        account_id,
        genre_id,
        count(*) AS paid_games,
        count(*) FILTER (minutes = 0) AS unplayed_games,
        round(sum(price_brl), 2) AS spent_brl,
        sum(minutes) / 60 AS hours
    FROM holdings
    JOIN gold_prices USING (appid)
    LEFT JOIN game_genres USING (appid)
    WHERE price_brl > 0
    GROUP BY ALL
)
SELECT
    *,
    spent_brl / nullif(hours, 0) AS brl_per_hour,
    sum(spent_brl) OVER genre / nullif(sum(hours) OVER genre, 0) AS all_brl_per_hour
FROM spending
WINDOW genre AS (PARTITION BY genre_id)
