-- uses: landed_snapshots
WITH records AS (
    SELECT account_id, fetched_at, game ->> 'appid' AS appid, game ->> 'rtime_last_played' AS rtime_last_played
    FROM landed_snapshots, unnest(games) AS owned(game)
    WHERE json_type(game) = 'OBJECT'
), appended AS (
    SELECT fetched_at
    FROM records
    ANTI JOIN bronze_playtime USING (account_id, appid, rtime_last_played)
    QUALIFY appid IS NULL
        OR rtime_last_played IS NULL
        OR row_number() OVER (PARTITION BY account_id, appid, rtime_last_played ORDER BY fetched_at) = 1
), events AS (
    SELECT fetched_at, 'reply' AS kind FROM library_replies
    UNION ALL SELECT fetched_at, 'snapshot' FROM landed_snapshots
    UNION ALL SELECT fetched_at, 'record' FROM records
    UNION ALL SELECT fetched_at, 'appended' FROM appended
), runs AS (
    SELECT
        timezone('UTC', fetched_at)::DATE AS run_date,
        count(*) FILTER (kind = 'reply') AS replies,
        count(*) FILTER (kind = 'snapshot') AS snapshots,
        count(*) FILTER (kind = 'record') AS records,
        count(*) FILTER (kind = 'appended') AS appended
    FROM events
    GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM bronze_playtime) + sum(appended) OVER (ORDER BY run_date))::BIGINT AS target_rows
FROM runs
