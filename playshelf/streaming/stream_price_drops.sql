-- uses: versions
WITH observations AS (
    SELECT version_id, appid, currency, ingested_at, cents
    FROM versions
    WHERE currency IS NOT NULL AND cents IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid, currency, ingested_at ORDER BY version_id DESC) = 1
)
SELECT
    * EXCLUDE cents,
    last(cents) OVER earlier / 100 AS old_price,
    cents / 100 AS new_price,
    cents < min(cents) OVER earlier AS new_low
FROM observations
WINDOW earlier AS (PARTITION BY appid, currency ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY new_price < old_price
