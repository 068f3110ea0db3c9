-- uses: versions
WITH states AS (
    SELECT appid, ingested_at, data.name, data.type, trim(data.publishers[1], ' ') AS publisher, required_age
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY appid, ingested_at ORDER BY version_id DESC) = 1
), openings AS (
    SELECT *, json_array(name, type, publisher, required_age)::VARCHAR AS tracked
    FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY appid ORDER BY ingested_at)
)
SELECT
    appid,
    ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY appid ORDER BY ingested_at) AS valid_to,
    name,
    type,
    publisher,
    required_age
FROM openings
