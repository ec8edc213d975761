-- How the staging table differs from one filled afresh.
-- uses: wanted_staging
SELECT id,
       CASE WHEN s.fields IS NULL THEN 'insert' WHEN w.fields IS NULL THEN 'delete'
           ELSE 'update' END
           AS change_kind,
       if(change_kind = 'update', array_to_string([
           field FOR field IN json_keys(s.fields)
               IF (s.fields ->> field) IS DISTINCT FROM (w.fields ->> field)
       ], ','), NULL) AS changed_columns,
       if(w.fields IS NULL, s.account_id, w.account_id) AS account_id,
       if(w.fields IS NULL, s.guid, w.guid) AS guid,
       if(w.fields IS NULL, s.viewed_at, w.viewed_at) AS viewed_at,
       id IN (SELECT view_id FROM pair_ledger) AS is_paired
FROM (SELECT *, to_json(v) AS fields FROM wanted_staging v) w
FULL JOIN (SELECT *, to_json(v) AS fields FROM staged_views v) s USING (id)
WHERE s.fields::VARCHAR IS DISTINCT FROM w.fields::VARCHAR
