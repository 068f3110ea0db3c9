-- uses: snapshot_records
SELECT
    account_id,
    file_name,
    appid,
    record ->> 'playtime_forever' AS playtime_forever,
    record ->> 'playtime_windows_forever' AS playtime_windows_forever,
    record ->> 'playtime_mac_forever' AS playtime_mac_forever,
    record ->> 'playtime_linux_forever' AS playtime_linux_forever,
    record ->> 'playtime_deck_forever' AS playtime_deck_forever,
    rtime_last_played,
    record ->> 'playtime_disconnected' AS playtime_disconnected,
    record ->> 'playtime_2weeks' AS playtime_2weeks
FROM snapshot_records
ANTI JOIN bronze_playtime USING (account_id, appid, rtime_last_played)
QUALIFY appid IS NULL
    OR rtime_last_played IS NULL
    OR row_number() OVER (PARTITION BY account_id, appid, rtime_last_played ORDER BY modified_at, file_name, place) = 1
