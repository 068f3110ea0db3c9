-- uses: typed_playtime
SELECT account_id, appid, round(minutes / 60, 2) AS playtime_forever, to_timestamp(played_at) AS rtime_last_played
FROM typed_playtime
