-- The plays of both kinds in one shape, with their local time and their lookup tokens.
SELECT *, timezone('America/New_York', timezone('UTC', watched_at)) AS history_at
FROM (
    SELECT 'movies' AS kind, id AS history_id, account_id, watched_at, date_added,
           tracker AS tracker_id, tracker AS title_id, title,
           NULL::INT AS season_number, NULL::INT AS episode_number,
           imdb AS primary_id, tmdb AS tmdb_id,
           'imdb://' || imdb || '?' AS primary_token,
           'themoviedb://' || tmdb || '?' AS tmdb_token
    FROM history_movies
    UNION ALL
    SELECT 'episodes', id, account_id, watched_at, date_added,
           episode_tracker, show_tracker, show_title,
           season_number, episode_number,
           show_tvdb, show_tmdb,
           'thetvdb://' || show_tvdb || '/' || season_number || '/' || episode_number || '?',
           'themoviedb://' || show_tmdb || '/' || season_number || '/' || episode_number || '?'
    FROM history_episodes
)
