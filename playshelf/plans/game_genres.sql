-- uses: current_documents
SELECT appid, unnest(genre_ids) AS genre_id
FROM current_documents
