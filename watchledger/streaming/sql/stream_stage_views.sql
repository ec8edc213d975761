-- The views that continuous staging adds.
-- uses: wanted_staging
FROM wanted_staging ANTI JOIN staged_views USING (id)
