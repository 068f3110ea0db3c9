-- uses: current_documents, label_mentions
WITH usual AS (
    SELECT kind, label_id, first(label ORDER BY votes DESC, label) AS usual_label
    FROM (SELECT kind, label_id, label, count(DISTINCT version_id) AS votes FROM label_mentions GROUP BY ALL)
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT appid, kind, label_id, label, usual_label
FROM current_documents
JOIN label_mentions USING (version_id)
LEFT JOIN usual USING (kind, label_id)
WHERE label_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid, kind, label_id ORDER BY place) = 1
