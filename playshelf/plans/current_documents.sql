-- uses: versions
SELECT *
FROM versions
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY ingested_at DESC, version_id DESC) = 1
