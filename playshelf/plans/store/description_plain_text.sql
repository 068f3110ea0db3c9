-- uses: visible_texts
SELECT DISTINCT version_id, visible AS plain_text, length(visible)::INT AS char_count
FROM bronze_details
LEFT JOIN visible_texts ON markup = data.detailed_description
