-- uses: typed_playtime
WITH latest AS (
    SELECT DISTINCT as_of, account_id, appid, round(minutes * 100 / 60)::HUGEINT AS hundredths, played_at
    FROM (SELECT DISTINCT last_day(ingest_date) AS as_of FROM typed_playtime)
    JOIN typed_playtime ON ingest_date <= as_of
    WHERE appid IS NOT NULL AND played_at IS NOT NULL AND minutes > 0
    QUALIFY rank() OVER (PARTITION BY as_of, account_id, appid ORDER BY played_at DESC) = 1
)
SELECT
    as_of,
    account_id,
    appid,
    hundredths / 100 AS playtime_forever,
    to_timestamp(played_at) AS rtime_last_played,
    (as_of - make_timestamp(played_at * 1000000)::DATE)::INT AS time_without_play,
    (hundredths * 100000 // sum(hundredths) OVER (PARTITION BY as_of, account_id) + 5) // 10 / 100 AS proporcao_tempo
FROM latest
