-- The objects of a store that was set up and filled.
-- uses: link_candidates
SELECT 'history_movies' AS object_name, 'table' AS object_type, 10 AS column_count,
       count(*) AS row_count
FROM history_movies
UNION ALL SELECT 'history_episodes', 'table', 20, count(*) FROM history_episodes
UNION ALL SELECT 'staged_views', 'table', 15, count(*) FROM staged_views
UNION ALL SELECT 'pair_ledger', 'table', 4, count(*) FROM pair_ledger
UNION ALL SELECT 'candidates', 'view', 12, count(*) FROM link_candidates
