WITH arrivals AS (
    SELECT 'library_replies' AS feed, fetched_at AS arrived_at FROM library_replies
    UNION ALL SELECT 'detail_replies', fetched_at FROM detail_replies
    UNION ALL SELECT 'rate_quotes', fetched_at FROM rate_quotes
    UNION ALL SELECT 'snapshot_files', modified_at FROM snapshot_files
    UNION ALL SELECT 'detail_files', modified_at FROM detail_files
    UNION ALL SELECT 'bronze_playtime', ingested_at FROM bronze_playtime
    UNION ALL SELECT 'bronze_details', ingested_at FROM bronze_details
), counts AS (
    SELECT feed, timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) AS found
    FROM arrivals
    WHERE arrival_date < DATE '2025-07-01'
    GROUP BY ALL
), calendar AS (
    SELECT feed, unnest(generate_series(min(arrival_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS arrival_date
    FROM counts
    GROUP BY feed
), weeks AS (
    SELECT *, median(found) OVER (PARTITION BY feed ORDER BY arrival_date ROWS 6 PRECEDING) AS usual_rows FROM counts
)
SELECT
    calendar.feed,
    calendar.arrival_date,
    coalesce(counts.found, 0) AS row_count,
    usual_rows,
    CASE
        WHEN row_count = 0 THEN 'silent'
        WHEN usual_rows IS NULL THEN 'first'
        WHEN row_count * 2 < usual_rows THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'usual'
    END AS status
FROM calendar
LEFT JOIN counts USING (feed, arrival_date)
ASOF LEFT JOIN weeks ON weeks.feed = calendar.feed AND weeks.arrival_date < calendar.arrival_date
