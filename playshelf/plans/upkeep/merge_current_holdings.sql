-- uses: holdings
SELECT account_id, appid, minutes, to_timestamp(played_at) AS last_played, first_ingested_at
FROM holdings
