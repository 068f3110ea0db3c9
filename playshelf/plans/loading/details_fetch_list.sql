WITH newest AS (
    SELECT account_id, file_name, try(json(content)) AS parsed
    FROM snapshot_files
    WHERE file_name LIKE '%.json'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY modified_at DESC, file_name DESC) = 1
)
SELECT account_id, file_name, record ->> 'appid' AS appid
FROM newest, unnest(list_concat(json_extract(parsed, '$[*]'), json_extract(parsed, '$.*'))) AS records(record)
WHERE appid IS NOT NULL
