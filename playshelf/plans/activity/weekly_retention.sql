-- uses: plays, game_genres
WITH past AS (
    SELECT *, min(play_date) OVER (PARTITION BY account_id, appid) AS first_day
    FROM plays
    WHERE play_date < DATE '2025-07-01'
), weeks AS (
    SELECT
        account_id,
        appid,
        genre_id,
        date_trunc('week', first_day)::DATE AS cohort_week,
        ((play_date - cohort_week) // 7)::INT AS week_offset,
        count(DISTINCT (account_id, appid)) OVER (PARTITION BY genre_id, cohort_week) AS starts
    FROM past
    LEFT JOIN game_genres USING (appid)
    WHERE first_day >= DATE '2025-03-03'
)
SELECT
    genre_id,
    cohort_week,
    week_offset,
    starts,
    count(DISTINCT (account_id, appid)) AS retained,
    retained / starts AS retention
FROM weeks
GROUP BY genre_id, cohort_week, week_offset, starts
