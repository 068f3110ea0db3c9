WITH lists AS (
    SELECT version_id, 'genre' AS kind, data.genres AS labels FROM bronze_details
    UNION SELECT version_id, 'category', data.categories FROM bronze_details
)
SELECT
    version_id,
    kind,
    place,
    try_cast(regexp_extract(element.id, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS label_id,
    trim(element.description, ' ') AS label
FROM (SELECT version_id, kind, unnest(labels) AS element, generate_subscripts(labels, 1) AS place FROM lists)
