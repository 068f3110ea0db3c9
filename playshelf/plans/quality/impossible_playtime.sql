-- uses: counter_steps
SELECT
    account_id,
    appid,
    count(*) AS jumps,
    sum(excess)::BIGINT AS excess_minutes,
    timezone('UTC', make_timestamp(min(played_at) * 1000000)) AS first_jump_at
FROM (SELECT *, counter - earlier - (played_at - earlier_at) // 60 AS excess FROM counter_steps WHERE earlier_at > 0)
WHERE excess > 5
GROUP BY ALL
