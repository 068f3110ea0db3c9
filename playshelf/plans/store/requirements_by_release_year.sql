-- uses: current_documents, games_fit_pc
SELECT
    CASE
        WHEN regexp_full_match(data.release_date.date, '([0-9]{1,2} [A-Z][a-z]{2}|[A-Z][a-z]{2} [0-9]{1,2}), [0-9]{4}')
        THEN year(try_strptime(data.release_date.date, ['%d %b, %Y', '%b %d, %Y']))::INT
    END AS release_year,
    count(*) AS games,
    median(memory_mb) AS median_memory_mb,
    median(storage_mb) AS median_storage_mb
FROM current_documents
JOIN games_fit_pc USING (appid)
WHERE data.type = 'game'
GROUP BY ALL
