-- uses: landed_snapshots
SELECT
    account_id,
    file_name,
    count(*) AS game_count,
    sum(try_cast(regexp_extract(game ->> 'playtime_forever', '^ *[+-]?[0-9]{1,10} *$') AS BIGINT))::BIGINT
        AS total_minutes
FROM landed_snapshots, unnest(games) AS owned(game)
GROUP BY ALL
