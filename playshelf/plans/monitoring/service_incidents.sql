-- uses: call_outcomes
WITH timed AS (
    SELECT *, epoch_us(fetched_at) // 60000000 AS clock_minute, outcome NOT IN ('usable', 'empty') AS failed
    FROM call_outcomes
), bad AS (
    SELECT service, clock_minute, clock_minute - lag(clock_minute) OVER in_order > 5 AS opens
    FROM timed
    GROUP BY service, clock_minute
    HAVING avg(failed::INT) >= 0.25
    WINDOW in_order AS (PARTITION BY service ORDER BY clock_minute)
), stretches AS (
    SELECT service, min(clock_minute) AS first_minute, max(clock_minute) AS last_minute
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY service ORDER BY clock_minute) AS incident FROM bad)
    GROUP BY service, incident
)
SELECT
    service,
    min(fetched_at) FILTER (failed) AS first_at,
    max(fetched_at) FILTER (failed) AS last_at,
    count(*) FILTER (failed) AS failures,
    count(*) AS calls,
    failures / calls AS failure_share
FROM stretches
JOIN timed USING (service)
WHERE clock_minute BETWEEN first_minute AND last_minute
GROUP BY service, first_minute
HAVING failures >= 3 AND failure_share >= 0.25
