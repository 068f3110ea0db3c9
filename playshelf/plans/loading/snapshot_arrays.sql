SELECT account_id, file_name, modified_at, parsed -> '$[*]' AS elements
FROM (SELECT *, try(json(content)) AS parsed FROM (SELECT DISTINCT * FROM snapshot_files))
WHERE file_name LIKE '%.json' AND json_type(parsed) = 'ARRAY'
