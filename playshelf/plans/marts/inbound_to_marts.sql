-- uses: snapshot_records, usable_quotes
WITH runs AS (
    SELECT DISTINCT timezone('UTC', modified_at)::DATE AS run_date
    FROM (SELECT modified_at FROM snapshot_files UNION SELECT modified_at FROM detail_files)
), ingested AS (
    SELECT
        timezone('UTC', modified_at)::DATE AS landed_on,
        account_id,
        try_cast(regexp_extract(appid, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS game,
        try_cast(regexp_extract(rtime_last_played, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS played_at,
        round(minutes * 100 / 60)::BIGINT AS hundredths
    FROM snapshot_records
    QUALIFY row_number() OVER (PARTITION BY account_id, appid, rtime_last_played ORDER BY modified_at, file_name, place) = 1
), played AS (
    SELECT run_date, account_id, game, played_at, sum(DISTINCT hundredths) AS hundredths
    FROM runs
    JOIN ingested ON landed_on <= run_date
    WHERE game IS NOT NULL AND played_at IS NOT NULL AND hundredths > 0
    GROUP BY run_date, account_id, game, played_at
    QUALIFY played_at = max(played_at) OVER (PARTITION BY run_date, account_id, game)
), last_of_day AS (
    SELECT file_name, modified_at, timezone('UTC', modified_at)::DATE AS landed_on, try(json(content)) -> 'data' AS page
    FROM detail_files
    WHERE file_name LIKE '%.json'
    QUALIFY row_number() OVER (PARTITION BY file_name, landed_on ORDER BY modified_at DESC) = 1
), pages AS (
    SELECT
        run_date,
        try_cast(regexp_extract(page ->> 'store_appid', '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS game,
        lower(page ->> 'is_free') = 'true' AS is_free,
        page ->> '$.price_overview.currency' AS currency,
        try_cast(regexp_extract(page ->> '$.price_overview.final', '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS cents
    FROM runs
    JOIN last_of_day ON landed_on <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, game ORDER BY modified_at DESC, file_name DESC) = 1
), rates AS (
    SELECT run_date, currency, first(bid ORDER BY fetched_at DESC, quote_id DESC) AS bid
    FROM runs
    JOIN usable_quotes ON timezone('UTC', fetched_at)::DATE <= run_date AND currency <> '-'
    GROUP BY ALL
)
SELECT
    run_date,
    account_id,
    count(*) AS played_games,
    sum(hundredths) / 100 AS hours,
    (run_date - timezone('UTC', to_timestamp(max(played_at)))::DATE)::INT AS idle_days,
    coalesce(sum(if(is_free, 0, round(cents::DECIMAL(10, 0) * coalesce(bid, 1::DECIMAL(27, 18)))))::BIGINT, 0) / 100
        AS played_brl
FROM played
LEFT JOIN pages USING (run_date, game)
LEFT JOIN rates USING (run_date, currency)
GROUP BY run_date, account_id
