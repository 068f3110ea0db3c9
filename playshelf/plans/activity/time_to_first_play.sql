-- uses: typed_playtime, game_genres
WITH acquired AS (
    SELECT
        appid,
        min(ingest_date) AS seen_on,
        min(ingest_date) FILTER (minutes > 0 AND played_at IS NOT NULL) AS played_on
    FROM typed_playtime
    WHERE appid IS NOT NULL
    GROUP BY account_id, appid
    QUALIFY min(ingest_date) > min(min(ingest_date)) OVER (PARTITION BY account_id)
), waits AS (
    SELECT
        genre_id,
        (coalesce(played_on, (SELECT max(ingest_date) FROM typed_playtime)) - seen_on)::INT AS waited,
        played_on
    FROM acquired
    LEFT JOIN game_genres USING (appid)
), counts AS (
    SELECT
        points.genre_id,
        points.waited AS days,
        count(*) AS waiting,
        count(played_on) FILTER (waits.waited = points.waited) AS first_plays
    FROM (SELECT DISTINCT genre_id, waited FROM waits) AS points
    JOIN waits ON waits.genre_id IS NOT DISTINCT FROM points.genre_id AND waits.waited >= points.waited
    GROUP BY points.genre_id, points.waited
)
SELECT *, product(1 - first_plays / waiting) OVER (PARTITION BY genre_id ORDER BY days) AS unplayed_share
FROM counts
