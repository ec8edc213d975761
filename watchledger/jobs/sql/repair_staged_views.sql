-- The staging table with idle servers' times corrected and unpaired views deleted.
-- uses: time_corrections, busy_accounts
SELECT * FROM staged_views SEMI JOIN busy_accounts USING (account_id)
UNION ALL
SELECT v.* REPLACE (coalesce(c.history_at, v.viewed_at) AS viewed_at)
FROM (FROM staged_views ANTI JOIN busy_accounts USING (account_id)) v
LEFT JOIN time_corrections c ON c.view_id = v.id
WHERE v.id IN (SELECT view_id FROM pair_ledger)
