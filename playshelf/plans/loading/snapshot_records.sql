-- uses: snapshot_arrays
SELECT
    *,
    record ->> 'appid' AS appid,
    record ->> 'rtime_last_played' AS rtime_last_played,
    try_cast(regexp_extract(record ->> 'playtime_forever', '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS minutes
FROM (
    SELECT account_id, file_name, modified_at, unnest(elements) AS record, generate_subscripts(elements, 1) AS place
    FROM snapshot_arrays
)
WHERE json_type(record) = 'OBJECT'
