-- uses: silver_playtime
WITH latest AS (
    SELECT *, round(playtime_forever * 100)::HUGEINT AS hundredths
    FROM (SELECT DISTINCT * FROM silver_playtime)
    WHERE appid IS NOT NULL AND rtime_last_played IS NOT NULL AND playtime_forever > 0
    QUALIFY rank() OVER (PARTITION BY account_id, appid ORDER BY rtime_last_played DESC) = 1
)
SELECT
    * EXCLUDE hundredths,
    (DATE '2025-07-01' - timezone('UTC', rtime_last_played)::DATE)::INT AS time_without_play,
    (hundredths * 100000 // sum(hundredths) OVER (PARTITION BY account_id) + 5) // 10 / 100 AS proporcao_tempo
FROM latest
