-- uses: snapshot_records
WITH steps AS (
    SELECT account_id, file_name AS later, lag(file_name) OVER (PARTITION BY account_id ORDER BY file_name) AS earlier
    FROM snapshot_arrays
    WHERE len(elements) > 0
    QUALIFY earlier IS NOT NULL
), games AS (
    SELECT
        account_id,
        file_name,
        try_cast(regexp_extract(appid, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS game,
        max(minutes) AS minutes
    FROM snapshot_records
    WHERE game IS NOT NULL
    GROUP BY ALL
)
SELECT
    account_id,
    later AS file_name,
    game AS appid,
    CASE
        WHEN was.file_name IS NULL THEN 'added'
        WHEN now.file_name IS NULL THEN 'removed'
        WHEN now.minutes > was.minutes THEN 'played'
        WHEN now.minutes < was.minutes THEN 'reset'
    END AS change_type,
    was.minutes AS old_minutes,
    now.minutes AS new_minutes
FROM (SELECT * FROM steps JOIN games USING (account_id) WHERE file_name = earlier) AS was
FULL JOIN (SELECT * FROM steps JOIN games USING (account_id) WHERE file_name = later) AS now
    USING (account_id, later, game)
WHERE change_type IS NOT NULL
