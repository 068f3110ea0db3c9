-- uses: counter_steps
WITH sessions AS (
    SELECT appid, greatest(played_at - 60 * gain, earlier_at) AS opens, played_at AS closes
    FROM (SELECT *, if(counter < earlier, counter, counter - earlier) AS gain FROM counter_steps)
    WHERE gain > 0
), pieces AS (
    SELECT appid, day, greatest(opens, day * 86400) AS opens, closes
    FROM (SELECT *, unnest(generate_series(opens // 86400, (closes - 1) // 86400)) AS day FROM sessions)
), moments AS (
    SELECT moment.appid, moment.day, moment.opens, count(*) AS players
    FROM (SELECT DISTINCT appid, day, opens FROM pieces) AS moment
    JOIN pieces ON pieces.appid = moment.appid AND pieces.day = moment.day
        AND pieces.opens <= moment.opens AND moment.opens < pieces.closes
    GROUP BY ALL
)
SELECT appid, DATE '1970-01-01' + day::INT AS play_date, players AS peak_players, to_timestamp(opens) AS peak_at
FROM moments
QUALIFY row_number() OVER (PARTITION BY appid, day ORDER BY players DESC, opens) = 1
