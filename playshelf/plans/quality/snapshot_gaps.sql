-- uses: snapshot_arrays
WITH files AS (
    SELECT DISTINCT
        account_id,
        file_name,
        try_cast(regexp_extract(file_name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS run_day,
        coalesce(len(elements) > 0, false) AS good
    FROM snapshot_files
    LEFT JOIN snapshot_arrays USING (account_id, file_name)
    WHERE run_day IS NOT NULL
), expected AS (
    SELECT
        account_id,
        unnest(generate_series(first_day, (SELECT max(run_day) FROM files), INTERVAL 1 DAY))::DATE AS run_day
    FROM (SELECT account_id, min(run_day) AS first_day FROM files GROUP BY ALL)
), missing AS (
    SELECT
        account_id,
        run_day,
        count(file_name) AS bad_files,
        run_day - (row_number() OVER (PARTITION BY account_id ORDER BY run_day))::INT AS gap
    FROM expected
    LEFT JOIN files USING (account_id, run_day)
    GROUP BY account_id, run_day
    HAVING bool_or(good) IS NOT true
)
SELECT
    account_id,
    min(run_day) AS gap_start,
    max(run_day) AS gap_end,
    count(*)::INT AS gap_days,
    sum(bad_files)::BIGINT AS bad_files
FROM missing
GROUP BY account_id, gap
