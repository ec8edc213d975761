-- The stored episode plays and the first delivery of each new one.
-- uses: delivered_plays
SELECT * FROM history_episodes
UNION ALL
SELECT id, account_id, show_title, show_year, season_number, episode_number, episode_title,
       show_tracker, show_slug, show_tvdb, show_imdb, show_tmdb, show_tvrage,
       episode_tracker, episode_tvdb, episode_imdb, episode_tmdb, episode_tvrage,
       watched_at, TIMESTAMP '2025-01-01'
FROM delivered_plays
WHERE kind = 'episodes' AND arrival = 1 AND id NOT IN (SELECT id FROM history_episodes)
