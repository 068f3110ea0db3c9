-- uses: snapshot_arrays, snapshot_records
WITH pending AS (
    SELECT
        account_id,
        file_name,
        count(DISTINCT (appid, rtime_last_played)) FILTER (appid IS NOT NULL AND rtime_last_played IS NOT NULL)
            + count(*) FILTER (appid IS NULL OR rtime_last_played IS NULL) AS found
    FROM snapshot_records
    ANTI JOIN bronze_playtime USING (account_id, appid, rtime_last_played)
    GROUP BY ALL
), newest AS (
    SELECT account_id, first(file_name ORDER BY modified_at DESC, file_name DESC) AS newest_name
    FROM snapshot_files
    WHERE file_name LIKE '%.json'
    GROUP BY ALL
)
SELECT
    account_id,
    file_name,
    modified_at,
    coalesce(found, 0) AS pending_records,
    CASE
        WHEN modified_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' THEN 'keep'
        WHEN found > 0 THEN 'ingest_first'
        WHEN file_name = newest_name THEN 'keep_newest'
        WHEN elements IS NULL THEN 'inspect'
        ELSE 'expire'
    END AS action
FROM (SELECT DISTINCT account_id, file_name, modified_at FROM snapshot_files)
LEFT JOIN snapshot_arrays USING (account_id, file_name, modified_at)
LEFT JOIN pending USING (account_id, file_name)
LEFT JOIN newest USING (account_id)
