-- uses: current_documents
WITH boards AS (
    SELECT appid, required_age AS store_age, to_json(data.ratings) AS ratings, unnest(json_keys(ratings)) AS board
    FROM current_documents
), rated AS (
    SELECT
        appid,
        board,
        lower(trim(ratings -> board ->> 'rating', ' ')) AS rating,
        try_cast(regexp_extract(ratings -> board ->> 'required_age', '^ *[+-]?[0-9]{1,10} *$') AS BIGINT)
            AS required_age,
        [
            trim(line, ' ')
            FOR line IN regexp_split_to_array(coalesce(ratings -> board ->> 'descriptors', ''), '[\r\n]')
            IF trim(line, ' ') <> ''
        ] AS descriptors,
        store_age
    FROM boards
)
SELECT * EXCLUDE store_age, greatest(store_age, max(required_age) OVER (PARTITION BY appid)) AS strictest_age
FROM rated
WHERE rating <> ''
