-- uses: typed_playtime
SELECT DISTINCT account_id, appid, played_at, make_timestamp(played_at * 1000000)::DATE AS play_date
FROM typed_playtime
WHERE appid IS NOT NULL AND played_at > 0
