-- uses: current_documents
WITH RECURSIVE named AS (
    SELECT appid, try_cast(regexp_extract(
        unnest(list_concat(data.dlc, [demo.appid FOR demo IN data.demos])), '^ *[+-]?[0-9]{1,10} *$'
    ) AS BIGINT) AS other
    FROM current_documents
), offered AS (
    SELECT appid, try_cast(regexp_extract(unnest(data.packages), '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS package
    FROM current_documents
), links AS (
    SELECT appid, other FROM named WHERE other IN (SELECT appid FROM current_documents)
    UNION SELECT other, appid FROM named WHERE other IN (SELECT appid FROM current_documents)
    UNION SELECT one.appid, other.appid FROM offered AS one JOIN offered AS other USING (package)
), reached AS (
    SELECT appid, appid AS relative FROM current_documents
    UNION
    SELECT reached.appid, links.other FROM reached JOIN links ON links.appid = reached.relative
)
SELECT appid, min(relative) AS family_id, count(*) AS family_size
FROM reached
GROUP BY ALL
