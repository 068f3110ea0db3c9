-- uses: details_fetch_list, land_detail_documents
SELECT
    appid,
    accounts,
    CASE
        WHEN appid NOT IN (SELECT appid FROM detail_replies) THEN 'no_reply'
        WHEN file_name IS NULL THEN 'failed'
        WHEN success THEN 'loaded'
        ELSE 'unavailable'
    END AS outcome,
    name
FROM (SELECT appid, count(DISTINCT account_id) AS accounts FROM details_fetch_list GROUP BY ALL)
LEFT JOIN land_detail_documents ON file_name = appid || '.json'
