-- uses: holdings, versions, document_changes
WITH histories AS (
    SELECT
        appid,
        max(ingested_at) AS document_at,
        timezone('UTC', min(ingested_at))::DATE AS first_day,
        timezone('UTC', max(ingested_at))::DATE AS latest_day
    FROM versions
    GROUP BY appid
), chances AS (
    SELECT
        appid,
        owners,
        document_at,
        CASE
            WHEN document_at IS NULL THEN 1
            ELSE least(1, (coalesce(changes, 0) + 1) * (DATE '2025-07-01' - latest_day) / (latest_day - first_day + 30))
        END AS outdated_chance,
        outdated_chance * owners AS priority
    FROM (SELECT appid, count(*) AS owners FROM holdings GROUP BY appid)
    LEFT JOIN histories USING (appid)
    LEFT JOIN (SELECT appid, count(*) AS changes FROM document_changes GROUP BY appid) USING (appid)
)
SELECT row_number() OVER (ORDER BY priority DESC, appid) AS place, *, place <= 1000 AS within_budget
FROM chances
WHERE priority > 0
