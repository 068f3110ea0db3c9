SELECT
    try_cast(regexp_extract(data.store_appid, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS appid,
    version_id,
    ingested_at,
    data,
    data.price_overview.currency AS currency,
    try_cast(regexp_extract(data.price_overview.final, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS cents,
    try_cast(regexp_extract(data.required_age, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS required_age,
    list_distinct([try_cast(regexp_extract(x.id, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) FOR x IN data.genres])
        AS genre_ids,
    list_distinct([try_cast(regexp_extract(x.id, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) FOR x IN data.categories])
        AS category_ids
FROM bronze_details
WHERE appid IS NOT NULL
