-- uses: holdings, current_documents
SELECT
    account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY minutes DESC, appid))::INT AS place,
    appid,
    data.name,
    minutes
FROM holdings
LEFT JOIN current_documents USING (appid)
WHERE minutes > 0
QUALIFY place <= 5
