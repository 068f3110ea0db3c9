SELECT
    account_id,
    try_cast(regexp_extract(appid, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS appid,
    try_cast(regexp_extract(playtime_forever, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS minutes,
    try_cast(regexp_extract(rtime_last_played, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS played_at,
    ingested_at,
    timezone('UTC', ingested_at)::DATE AS ingest_date,
    bronze_playtime AS raw
FROM bronze_playtime
