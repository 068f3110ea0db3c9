-- uses: silver_playtime, silver_details
SELECT
    account_id, appid, name, type, playtime_forever, rtime_last_played, header_image, is_free, publishers,
    required_age, website, short_description, id_genres, description_genres, id_categories, description_categories,
    languages, os, processor, memory, graphics, storage, currency, price
FROM silver_playtime
LEFT JOIN silver_details ON store_appid = appid
