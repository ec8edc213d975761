-- Tracker titles clustered by closing "shares an external id" transitively.
-- uses: stored_plays
WITH RECURSIVE owned AS (
    SELECT 'movies' AS kind, tracker AS tracker_id, 'imdb' AS source, lower(imdb) AS id
    FROM history_movies
    UNION SELECT 'movies', tracker, 'tmdb', lower(tmdb) FROM history_movies
    UNION SELECT 'shows', show_tracker, 'tvdb', lower(show_tvdb) FROM history_episodes
    UNION SELECT 'shows', show_tracker, 'imdb', lower(show_imdb) FROM history_episodes
    UNION SELECT 'shows', show_tracker, 'tmdb', lower(show_tmdb) FROM history_episodes
), titles AS (
    SELECT if(kind = 'movies', kind, 'shows') AS kind, title_id AS tracker_id, count(*) AS plays
    FROM stored_plays WHERE title_id IS NOT NULL GROUP BY ALL
), reachable AS (
    SELECT kind, tracker_id, tracker_id AS other FROM titles
    UNION
    SELECT r.kind, r.tracker_id, b.tracker_id
    FROM reachable r
    JOIN owned a ON a.kind = r.kind AND a.tracker_id = r.other AND a.id <> ''
    JOIN owned b ON b.kind = a.kind AND b.source = a.source AND b.id = a.id
        AND b.tracker_id IS NOT NULL
)
SELECT kind, tracker_id, min(other) AS cluster_id, count(*) AS cluster_size, plays
FROM titles JOIN reachable USING (kind, tracker_id) GROUP BY ALL
