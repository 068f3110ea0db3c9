-- uses: gold_bigtable
SELECT DISTINCT
    appid, name, type, header_image, publishers, required_age, website, short_description, languages,
    os, processor, memory, graphics, storage
FROM gold_bigtable
