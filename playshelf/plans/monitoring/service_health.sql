-- uses: call_outcomes
SELECT *, calls / sum(calls) OVER (PARTITION BY service, call_date) AS share
FROM (
    SELECT service, timezone('UTC', fetched_at)::DATE AS call_date, outcome, count(*) AS calls
    FROM call_outcomes
    GROUP BY ALL
)
