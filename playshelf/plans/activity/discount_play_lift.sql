-- uses: versions, plays
WITH timeline AS (
    SELECT
        appid,
        ingested_at AS started_at,
        coalesce(try_cast(regexp_extract(data.price_overview.discount_percent, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT), 0)
            AS discount_percent
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY appid, ingested_at ORDER BY version_id DESC) = 1
), starts AS (
    SELECT *
    FROM timeline
    QUALIFY discount_percent > 0 AND lag(discount_percent) OVER (PARTITION BY appid ORDER BY started_at) <= 0
), nearby AS (
    SELECT starts.*, account_id, floor((played_at * 1000000 - epoch_us(started_at)) / (168 * 3600e6)) AS weeks_later
    FROM starts
    LEFT JOIN plays USING (appid)
)
SELECT
    appid,
    started_at,
    discount_percent,
    count(DISTINCT account_id) FILTER (weeks_later = -1) AS players_before,
    count(DISTINCT account_id) FILTER (weeks_later = 0) AS players_after,
    players_after / nullif(players_before, 0) AS lift
FROM nearby
GROUP BY appid, started_at, discount_percent
