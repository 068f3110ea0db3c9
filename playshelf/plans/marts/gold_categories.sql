-- uses: gold_bigtable, gold_playtime
SELECT
    account_id,
    description_categories AS categories,
    count(*) AS qtd_games,
    round(sum(hours), 2) AS playtime_total,
    list(appid ORDER BY appid) AS appids
FROM (
    SELECT DISTINCT account_id, appid, id_categories, description_categories FROM gold_bigtable WHERE appid IS NOT NULL
)
LEFT JOIN (SELECT account_id, appid, max(playtime_forever) AS hours FROM gold_playtime GROUP BY ALL)
    USING (account_id, appid)
GROUP BY ALL
