-- uses: plays
WITH days AS (
    SELECT
        account_id,
        play_date,
        play_date - (row_number() OVER (PARTITION BY account_id ORDER BY play_date))::INT AS run
    FROM (SELECT DISTINCT account_id, play_date FROM plays)
), runs AS (
    SELECT
        account_id,
        min(play_date) AS first_day,
        count(*) AS length,
        min(play_date) - lag(max(play_date)) OVER (PARTITION BY account_id ORDER BY run) - 1 AS break_days
    FROM days
    GROUP BY account_id, run
)
SELECT
    account_id,
    sum(length)::BIGINT AS active_days,
    count(*) AS streaks,
    max(length)::INT AS longest_days,
    first(first_day ORDER BY length DESC, first_day) AS longest_start,
    coalesce(max(break_days), 0)::INT AS longest_break_days
FROM runs
GROUP BY ALL
