-- uses: current_documents
WITH platforms AS (
    SELECT appid, 'pc' AS platform, to_json(data.pc_requirements) AS tiers FROM current_documents
    UNION ALL SELECT appid, 'mac', try(json(data.mac_requirements)) FROM current_documents
    UNION ALL SELECT appid, 'linux', try(json(data.linux_requirements)) FROM current_documents
), stated AS (
    SELECT appid, platform, tier, regexp_split_to_array(tiers ->> tier, '(?i)</?(br|li|p)([\s/][^>]*)?>') AS lines
    FROM platforms, unnest(['minimum', 'recommended']) AS names(tier)
    WHERE (tiers ->> tier) <> ''
)
SELECT appid, platform, tier, generate_subscripts(lines, 1) AS place, unnest(lines) AS markup
FROM stated
