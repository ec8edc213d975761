-- The stored movie plays and the first delivery of each new one.
-- uses: delivered_plays
SELECT * FROM history_movies
UNION ALL
SELECT id, account_id, title, movie_year, tmdb, imdb, slug, tracker, watched_at,
       TIMESTAMP '2025-01-01'
FROM delivered_plays
WHERE kind = 'movies' AND arrival = 1 AND id NOT IN (SELECT id FROM history_movies)
