-- uses: plays, game_genres
SELECT play_date, genre_id, count(*) AS plays, count(DISTINCT account_id) AS players
FROM plays
LEFT JOIN game_genres USING (appid)
GROUP BY ALL
