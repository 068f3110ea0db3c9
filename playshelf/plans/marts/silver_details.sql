-- uses: current_documents, label_mentions, requirement_fields
SELECT DISTINCT
    game.appid AS store_appid,
    data.name,
    data.type,
    data.header_image,
    CASE lower(data.is_free) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_free,
    trim(data.publishers[1], ' ') AS publishers,
    required_age,
    data.website,
    data.short_description,
    os,
    processor,
    memory,
    graphics,
    storage,
    genre.label_id AS id_genres,
    genre.label AS description_genres,
    category.label_id AS id_categories,
    category.label AS description_categories,
    list_filter(spoken, lambda item, place: list_position(spoken, item) = place) AS languages,
    coalesce(currency, '-') AS currency,
    coalesce(cents / 100, 0) AS price
FROM (
    SELECT *, [
        trim(item, ' ')
        FOR item IN split(regexp_replace(split(data.supported_languages, '<br>')[1], '</?strong>|\*', '', 'g'), ',')
    ] AS spoken
    FROM current_documents
) AS game
LEFT JOIN requirement_fields AS needs ON needs.appid = game.appid AND platform = 'pc' AND tier = 'minimum'
LEFT JOIN label_mentions AS genre ON genre.version_id = game.version_id AND genre.kind = 'genre'
LEFT JOIN label_mentions AS category ON category.version_id = game.version_id AND category.kind = 'category'
