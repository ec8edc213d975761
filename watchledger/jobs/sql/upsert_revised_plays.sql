-- How the latest delivery of each play differs from the stored one.
-- uses: delivered_plays
WITH stored AS (
    SELECT 'movies' AS kind, id, watched_at, to_json(m) AS fields FROM history_movies m
    UNION ALL
    SELECT 'episodes', id, watched_at, to_json(e) FROM history_episodes e
), compared AS (
    SELECT d.kind, d.id, d.account_id, d.watched_at, s.watched_at AS old_watched_at,
           s.fields AS old_fields, to_json(d) AS new_fields
    FROM delivered_plays d LEFT JOIN stored s ON s.kind = d.kind AND s.id = d.id
    WHERE d.arrival = d.arrivals
)
SELECT kind, id,
       if(old_fields IS NULL, 'insert', 'update') AS change_kind,
       array_to_string([
           field FOR field IN json_keys(old_fields)
           IF field <> 'date_added'
               AND (old_fields ->> field) IS DISTINCT FROM (new_fields ->> field)
       ], ',') AS changed_columns,
       account_id, watched_at, old_watched_at
FROM compared
WHERE old_fields IS NULL OR changed_columns <> ''
