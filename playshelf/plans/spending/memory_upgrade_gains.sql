-- uses: holdings, games_fit_pc, game_prices
WITH too_heavy AS (
    SELECT account_id, memory_mb, price_brl
    FROM holdings
    JOIN games_fit_pc USING (appid)
    JOIN game_prices USING (appid)
    WHERE memory_mb > 8192
)
SELECT sizes.*, count(*) AS unlocked_games, sum(price_brl)::DOUBLE AS unlocked_brl
FROM (SELECT DISTINCT account_id, memory_mb FROM too_heavy) AS sizes
JOIN too_heavy ON too_heavy.account_id = sizes.account_id AND too_heavy.memory_mb <= sizes.memory_mb
GROUP BY ALL
