-- Each play once for each of its links.
-- uses: stored_plays
SELECT *, primary_id AS web_id, lower(left(primary_token, -1)) AS link
FROM stored_plays WHERE primary_token IS NOT NULL
UNION ALL
SELECT *, tmdb_id, lower(left(tmdb_token, -1))
FROM stored_plays WHERE tmdb_token IS NOT NULL
