-- uses: holdings, current_documents
WITH pairs AS (
    SELECT DISTINCT appid, try_cast(regexp_extract(unnest(data.dlc), '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS dlc_appid
    FROM current_documents
), owners AS (
    SELECT appid, list(account_id) AS accounts FROM holdings GROUP BY ALL
)
SELECT
    pairs.appid,
    dlc_appid,
    coalesce(len(game.accounts), 0) AS base_owners,
    coalesce(len(list_intersect(game.accounts, add_on.accounts)), 0) AS both_owners,
    coalesce(len(add_on.accounts), 0) - both_owners AS orphan_owners,
    both_owners / nullif(base_owners, 0) AS attach_rate
FROM pairs
LEFT JOIN owners AS game ON game.appid = pairs.appid
LEFT JOIN owners AS add_on ON add_on.appid = dlc_appid
WHERE dlc_appid <> pairs.appid
