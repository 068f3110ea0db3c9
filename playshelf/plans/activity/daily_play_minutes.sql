-- uses: counter_steps
SELECT
    appid,
    make_timestamp(played_at * 1000000)::DATE AS play_date,
    sum(gain)::BIGINT AS minutes,
    count(DISTINCT account_id) FILTER (gain > 0) AS players,
    count(*) FILTER (counter < earlier) AS restarts
FROM (SELECT *, if(counter < earlier, counter, counter - earlier) AS gain FROM counter_steps WHERE earlier IS NOT NULL)
GROUP BY ALL
