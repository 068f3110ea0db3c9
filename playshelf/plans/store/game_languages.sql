-- uses: current_documents
WITH lists AS (
    SELECT appid, split(regexp_replace(split(data.supported_languages, '<br>')[1], '</?strong>', '', 'g'), ',') AS items
    FROM current_documents
), named AS (
    SELECT
        appid,
        trim(replace(item, '*', ''), ' ') AS language,
        min(place) AS place,
        bool_or(item LIKE '%*%') AS full_audio
    FROM (SELECT appid, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists)
    GROUP BY ALL
)
SELECT appid, language, (row_number() OVER (PARTITION BY appid ORDER BY place))::INT AS list_position, full_audio
FROM named
WHERE language <> ''
