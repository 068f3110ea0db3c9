-- uses: typed_playtime
WITH counters AS (
    SELECT
        account_id,
        appid,
        played_at,
        unnest(['windows', 'mac', 'linux', 'deck', 'offline']) AS platform,
        try_cast(regexp_extract(unnest([
            raw.playtime_windows_forever,
            raw.playtime_mac_forever,
            raw.playtime_linux_forever,
            raw.playtime_deck_forever,
            raw.playtime_disconnected
        ]), '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS counter
    FROM typed_playtime
    WHERE appid IS NOT NULL
), held AS (
    SELECT
        appid,
        platform,
        coalesce((max([played_at, counter]) FILTER (counter >= 0 AND played_at IS NOT NULL))[2], 0) AS latest
    FROM counters
    GROUP BY account_id, appid, platform
), games AS (
    SELECT appid, platform, sum(latest)::BIGINT AS minutes, count(*) FILTER (latest > 0) AS players
    FROM held
    GROUP BY ALL
)
SELECT
    *,
    minutes / nullif(sum(minutes) FILTER (platform IN ('windows', 'mac', 'linux')) OVER (PARTITION BY appid), 0)
        AS share
FROM games
