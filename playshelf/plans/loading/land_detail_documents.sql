WITH unwrapped AS (
    SELECT *, try(json(body)) -> '$.*' AS members, members[1] AS document FROM detail_replies
)
SELECT
    appid || '.json' AS file_name,
    reply_id,
    CASE lower(document ->> 'success') WHEN 'true' THEN true WHEN 'false' THEN false END AS success,
    document ->> '$.data.store_appid' AS store_appid,
    document ->> '$.data.name' AS name,
    document ->> '$.data.price_overview.final' AS price_final
FROM unwrapped
WHERE len(members) = 1 AND json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, reply_id DESC) = 1
