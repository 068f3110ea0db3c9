-- uses: holdings, typed_playtime, versions, price_history_brl
WITH purchases AS (
    SELECT
        account_id,
        holdings.appid,
        first_ingested_at AS acquired_at,
        prices.ingested_at AS priced_at,
        price_brl AS paid_brl,
        try_cast(regexp_extract(discount, '^ *[+-]?[0-9]{1,10} *$') AS BIGINT) AS discount_percent
    FROM holdings
    JOIN (SELECT account_id, min(ingest_date) AS tracked_from FROM typed_playtime GROUP BY ALL) USING (account_id)
    LEFT JOIN price_history_brl AS prices ON prices.appid = holdings.appid AND prices.ingested_at <= first_ingested_at
    LEFT JOIN (SELECT DISTINCT version_id, data.price_overview.discount_percent AS discount FROM versions)
        USING (version_id)
    WHERE timezone('UTC', first_ingested_at)::DATE > tracked_from
    QUALIFY row_number() OVER (PARTITION BY account_id, holdings.appid ORDER BY priced_at DESC, version_id DESC) = 1
)
SELECT
    *,
    coalesce(sum(round(paid_brl * 100)::BIGINT) OVER (PARTITION BY account_id ORDER BY acquired_at), 0) / 100 AS spent_brl
FROM purchases
