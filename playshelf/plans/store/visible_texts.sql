-- uses: requirement_lines, entity_names
WITH marked_up AS (
    SELECT data.detailed_description AS markup FROM bronze_details UNION SELECT markup FROM requirement_lines
), pieces AS (
    SELECT markup, regexp_extract_all(
        regexp_replace(
            markup, '(?is)<!--.*?-->|<script\b.*?</script[^>]*>|<style\b.*?</style[^>]*>|<[a-z/][^>]*>', ' ', 'g'
        ),
        '&#?\w+;|&|[^&]+'
    ) AS pieces
    FROM marked_up
    WHERE markup <> ''
), decoded AS (
    SELECT markup, [
        CASE
            WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INT)
            WHEN piece LIKE '&%' THEN coalesce(characters[piece[2:-2]], piece)
            ELSE piece
        END
        FOR piece IN pieces
    ] AS pieces
    FROM pieces, entity_names
)
SELECT markup, trim(regexp_replace(coalesce(array_to_string(pieces, ''), ''), '[\s\v\xA0]+', ' ', 'g'), ' ') AS visible
FROM decoded
