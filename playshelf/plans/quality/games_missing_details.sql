-- uses: holdings, current_documents
SELECT
    appid,
    if(ingested_at IS NULL, 'missing', 'stale') AS problem,
    ingested_at AS document_at,
    count(*) AS owners,
    sum(minutes)::BIGINT AS minutes
FROM holdings
LEFT JOIN current_documents USING (appid)
WHERE ingested_at IS NULL OR ingested_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
GROUP BY ALL
