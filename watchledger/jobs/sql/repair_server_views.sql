-- The servers' log with idle servers' times corrected and unpaired views deleted.
-- uses: time_corrections, busy_accounts, purgeable_views
SELECT * FROM server_views SEMI JOIN busy_accounts USING (account_id)
UNION ALL
SELECT v.* REPLACE (coalesce(c.history_at, v.viewed_at) AS viewed_at)
FROM (FROM server_views ANTI JOIN busy_accounts USING (account_id)) v
LEFT JOIN time_corrections c ON c.view_id = v.id
WHERE v.id NOT IN (SELECT id FROM purgeable_views)
