WITH playtime AS (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE playtime_2weeks)) FROM bronze_playtime
), details AS (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE data)) FROM bronze_details
), pages AS (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE demos)) FROM (SELECT data.* FROM bronze_details)
)
SELECT 'playtime' AS table_name, field AS column_name, row_count, filled_count
FROM playtime UNPIVOT (filled_count FOR field IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'details', field, row_count, filled_count
FROM details UNPIVOT (filled_count FOR field IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'details', 'data.' || field, row_count, filled_count
FROM pages UNPIVOT (filled_count FOR field IN (COLUMNS(* EXCLUDE row_count)))
