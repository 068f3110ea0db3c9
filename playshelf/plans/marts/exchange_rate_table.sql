-- uses: current_documents, usable_quotes
SELECT priced.currency, coalesce(bid, 1)::VARCHAR::DOUBLE AS rate, fetched_at AS quoted_at
FROM (SELECT currency FROM current_documents WHERE currency IS NOT NULL UNION SELECT '-') AS priced
LEFT JOIN usable_quotes ON usable_quotes.currency = nullif(priced.currency, '-')
QUALIFY row_number() OVER (PARTITION BY priced.currency ORDER BY fetched_at DESC, quote_id DESC) = 1
