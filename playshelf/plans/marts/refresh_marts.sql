-- uses: gold_dim, gold_genres, gold_categories, gold_prices
SELECT 'silver_playtime' AS table_name, count(*) AS row_count, count(DISTINCT appid) AS games FROM silver_playtime
UNION ALL SELECT 'silver_details', count(*), count(DISTINCT store_appid) FROM silver_details
UNION ALL SELECT 'gold_bigtable', count(*), count(DISTINCT appid) FROM gold_bigtable
UNION ALL SELECT 'gold_dim', count(*), count(DISTINCT appid) FROM gold_dim
UNION ALL SELECT 'gold_playtime', count(*), count(DISTINCT appid) FROM gold_playtime
UNION ALL SELECT 'gold_genres', count(*), coalesce(len(list_distinct(flatten(list(appids)))), 0) FROM gold_genres
UNION ALL SELECT 'gold_categories', count(*), coalesce(len(list_distinct(flatten(list(appids)))), 0)
    FROM gold_categories
UNION ALL SELECT 'gold_prices', count(*), count(DISTINCT appid) FROM gold_prices
