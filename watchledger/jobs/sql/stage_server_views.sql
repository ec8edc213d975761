-- The staging table with the servers' new in-scope views.
-- uses: wanted_staging
SELECT *, false AS is_new FROM staged_views
UNION ALL
SELECT *, true FROM wanted_staging WHERE id NOT IN (SELECT id FROM staged_views)
