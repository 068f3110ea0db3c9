-- uses: typed_playtime
SELECT account_id, appid, coalesce(last_play[2], 0) AS minutes, last_play[1] AS played_at, first_ingested_at
FROM (
    SELECT
        account_id,
        appid,
        max([played_at, minutes]) FILTER (minutes > 0 AND played_at IS NOT NULL) AS last_play,
        min(ingested_at) AS first_ingested_at
    FROM typed_playtime
    WHERE appid IS NOT NULL
    GROUP BY ALL
)
