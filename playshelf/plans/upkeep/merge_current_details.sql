-- uses: current_documents
SELECT appid, version_id, ingested_at, data.name, first_ingested_at
FROM current_documents
JOIN (SELECT appid, min(ingested_at) AS first_ingested_at FROM versions GROUP BY ALL) USING (appid)
