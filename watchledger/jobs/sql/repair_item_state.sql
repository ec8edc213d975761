-- The servers' summaries, rebuilt from the repaired log.
-- uses: repair_server_views, busy_accounts
WITH judged AS (
    SELECT s.*,
           (SELECT count(*) FROM repair_server_views v
            WHERE v.account_id = s.account_id AND v.guid = s.guid) AS actual_count,
           (SELECT max(viewed_at) FROM repair_server_views v
            WHERE v.account_id = s.account_id AND v.guid = s.guid) AS actual_last
    FROM item_state s ANTI JOIN busy_accounts USING (account_id)
    WHERE NOT EXISTS (FROM server_accounts a WHERE a.account_id = s.account_id AND sync_enabled = 1)
       OR EXISTS (FROM repair_server_views v
                  WHERE (v.account_id = s.account_id AND v.guid = s.guid) IS NOT FALSE)
)
SELECT * FROM item_state SEMI JOIN busy_accounts USING (account_id)
UNION ALL
SELECT id, account_id, guid,
       if(actual_count > 0 AND EXISTS (
           FROM item_state twin
           WHERE twin.account_id = j.account_id AND twin.guid = j.guid
               AND twin.view_count <> j.actual_count
       ), actual_count, view_count),
       actual_last
FROM judged j
