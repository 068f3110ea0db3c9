WITH telling AS (
    SELECT account_id, fetched_at, reply_id, (try(json(body)) -> 'response')::VARCHAR = '{}' AS is_private
    FROM library_replies
    WHERE is_private OR json_type(try(json(body)), '$.response.games') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, reply_id DESC) = 1
), owners AS (
    SELECT account_id, 'replies' AS kind FROM library_replies
    UNION ALL SELECT account_id, 'files' FROM snapshot_files
    UNION ALL SELECT account_id, 'playtime' FROM bronze_playtime
)
SELECT
    account_id,
    erased,
    count(*) FILTER (erased) AS rows_removed,
    count(*) FILTER (NOT erased AND kind = 'replies') AS replies_left,
    count(*) FILTER (NOT erased AND kind = 'files') AS files_left,
    count(*) FILTER (NOT erased AND kind = 'playtime') AS playtime_left
FROM (SELECT account_id, kind, coalesce(is_private, false) AS erased FROM owners LEFT JOIN telling USING (account_id))
GROUP BY ALL
